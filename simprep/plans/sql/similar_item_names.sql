-- Item names that differ only in case, outer spaces or Unicode form.
WITH f AS ({item_basket_counts}),
n AS (SELECT item, upper(replace(trim(nfc_normalize(item), ' '), 'ß', 'SS')) AS plain, freq FROM f)
SELECT item, plain, freq FROM n WHERE plain IN (SELECT plain FROM n GROUP BY plain HAVING count(*) > 1)
