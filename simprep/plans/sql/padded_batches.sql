-- Padded ids and attention mask per slot.
SELECT split, shard, shard_pos, batch_id, example_id, input_ids, attention_mask FROM ({collated_rows})
