-- Rows, wrap-around repeats and distinct examples per replica (any permutation).
SELECT split, shard, count(*) AS n_rows, count(*) FILTER (WHERE slot >= n) AS n_wrapped,
       count(DISTINCT slot % n) AS n_distinct
FROM ({unshuffled_slots}) GROUP BY split, shard
