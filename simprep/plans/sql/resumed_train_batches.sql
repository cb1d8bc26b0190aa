-- Train rows of the unshuffled run from optimizer step 3 on.
SELECT shard, shard_pos, batch_id, step, example_id, input_ids, attention_mask, labels, image_bytes, image_path
FROM ({collated_rows}) WHERE split = 'train' AND step >= 3
