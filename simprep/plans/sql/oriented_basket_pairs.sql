-- Qualifying basket pairs with the smaller id first.
SELECT id1, year1, id2, year2, sim FROM ({cross_year_basket_pairs})
