-- Conversations rendered with the chat template.
SELECT example_id, text FROM (
  WITH chat_examples AS (SELECT 'conv' AS split, * FROM ({conversation_examples}))
  SELECT example_id,
    'A chat between a curious user and an artificial intelligence assistant. ' || repeat(' ', 28)
    || 'The assistant gives helpful, detailed, and polite answers to the user''s questions. ' || repeat(' ', 28)
    || coalesce(array_to_string(list_transform(messages, lambda m:
         CASE WHEN m.role = 'user'
              THEN repeat(' ', 28) || 'USER: ' || coalesce(m.content[1].text, 'None') || repeat(' ', 28) || ' '
              ELSE 'ASSISTANT: ' || coalesce(m.content[1].text, 'None') || repeat(' ', 28) || '</s>' END), ''), '') AS text
  FROM chat_examples)
