-- Conversations as examples: one text part per turn, turns in order, no images.
SELECT CAST(conv_id AS BIGINT) AS example_id,
       list({'role': role, 'content': [{'type': 'text', 'text': text}]}
            ORDER BY turn NULLS LAST, role NULLS LAST, text NULLS LAST) AS messages,
       CAST([] AS STRUCT(bytes BLOB, path VARCHAR)[]) AS images
FROM conversations GROUP BY conv_id
