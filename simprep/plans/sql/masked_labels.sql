-- Labels per slot: padded ids with padding as -100.
SELECT split, shard, shard_pos, example_id, labels FROM ({collated_rows})
