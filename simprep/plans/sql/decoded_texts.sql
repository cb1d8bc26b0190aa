-- Text of the non-special ids of each slot's padded ids.
SELECT split, shard, shard_pos, example_id,
       coalesce(array_to_string(list_transform(list_filter(input_ids, lambda x: x NOT IN (1, 2, 32000, 32001)), lambda x: chr(x)), ''), '') AS text
FROM ({collated_rows})
