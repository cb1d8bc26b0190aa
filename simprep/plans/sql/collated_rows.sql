-- Stand-in tokens, padded per batch, with attention mask and masked labels.
WITH t AS (
  SELECT *, [1] || list_transform(regexp_extract_all(text, '<image>|</s>|(?s).'), lambda c:
             CASE WHEN c = '<image>' THEN 32000 WHEN c = '</s>' THEN 2 ELSE unicode(c) END) AS ids
  FROM ({unshuffled_slots})),
p AS (SELECT *, max(len(ids)) OVER (PARTITION BY split, shard, batch_id) AS padded_len FROM t)
SELECT split, shard, shard_pos, batch_id, step, example_id,
       CAST(list_resize(ids, padded_len, 32001) AS INTEGER[]) AS input_ids,
       CAST(list_resize(list_transform(ids, lambda x: 1), padded_len, 0) AS INTEGER[]) AS attention_mask,
       CAST(list_transform(list_resize(ids, padded_len, 32001), lambda x: CASE WHEN x = 32001 THEN -100 ELSE x END) AS INTEGER[]) AS labels,
       images[1].bytes AS image_bytes, images[1].path AS image_path
FROM p
