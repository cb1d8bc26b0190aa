-- One row per message: its position, role and flattened parts.
WITH m AS (
  SELECT split, example_id, unnest(generate_series(0, len(messages) - 1)) AS msg_index,
         unnest(messages) AS msg
  FROM ({chat_examples}) WHERE messages IS NOT NULL)
SELECT split, example_id, CAST(msg_index AS INTEGER) AS msg_index, msg.role AS role,
  CASE WHEN msg.content IS NULL THEN NULL
       ELSE coalesce(array_to_string(list_transform(msg.content, lambda p:
              CASE WHEN p.type = 'text' THEN coalesce(p.text, 'None')
                   WHEN p.type = 'image' THEN '<image>' ELSE '' END), ''), '') END AS content_text
FROM m
