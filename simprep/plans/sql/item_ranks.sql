-- Items ranked from 1, rarest first, ties broken by the item.
WITH f AS ({item_basket_counts})
SELECT item, freq, row_number() OVER (ORDER BY freq, item) AS rank FROM f
