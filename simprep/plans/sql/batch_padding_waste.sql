-- Share of each padded batch that is padding.
SELECT split, shard, batch_id, CAST(count(*) AS INTEGER) AS n_examples,
       CAST(max(len(input_ids)) AS INTEGER) AS padded_len,
       CAST(sum(list_sum(attention_mask)) AS BIGINT) AS real_tokens,
       CAST(count(*) * max(len(input_ids)) - sum(list_sum(attention_mask)) AS BIGINT) AS pad_tokens,
       (count(*) * max(len(input_ids)) - sum(list_sum(attention_mask)))::DOUBLE / (count(*) * max(len(input_ids))) AS waste
FROM ({collated_rows}) GROUP BY split, shard, batch_id
