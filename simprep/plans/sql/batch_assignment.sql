-- Shard, position, batch and step of every slot (unshuffled).
SELECT split, shard, shard_pos, example_id, batch_id, pos_in_batch, step FROM ({unshuffled_slots})
