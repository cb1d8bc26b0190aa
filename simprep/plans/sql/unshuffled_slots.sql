-- Renderable examples over 4 replicas in id order, wrapping around, batches of 8.
WITH r AS (
  SELECT split, example_id, text, images,
         row_number() OVER (PARTITION BY split ORDER BY example_id) - 1 AS i,
         count(*) OVER (PARTITION BY split) AS n
  FROM ({rendered_examples}) WHERE text IS NOT NULL),
s AS (
  SELECT DISTINCT split, n FROM r),
slots AS (
  SELECT s.split, s.n, t.slot FROM s, range(0, CAST(ceil(s.n / 4.0) * 4 AS BIGINT)) t(slot))
SELECT slots.split, CAST(slot % 4 AS INTEGER) AS shard, CAST(slot // 4 AS BIGINT) AS shard_pos,
       r.example_id, r.text, r.images, slot, slots.n,
       CAST(slot // 4 // 8 AS BIGINT) AS batch_id, CAST((slot // 4) % 8 AS INTEGER) AS pos_in_batch,
       CAST(slot // 4 // 8 // 2 AS BIGINT) AS step
FROM slots JOIN r ON r.split = slots.split AND r.i = slots.slot % slots.n
