-- Order lines in the five-field purchase-line layout.
SELECT CAST(l_orderkey AS VARCHAR) AS record_id, CAST(l_partkey AS VARCHAR) AS name,
       CAST(trunc(l_quantity) AS INTEGER) AS quantity,
       strftime(o_orderdate, '%-d/%-m/%Y  %-I:%M:%S %p') AS date_text,
       CAST(l_extendedprice AS DOUBLE) AS price
FROM lineitem JOIN orders ON l_orderkey = o_orderkey
