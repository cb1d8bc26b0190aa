-- Each example with its rendered training string (null when a message or its content is null).
SELECT split, example_id, images,
  CASE WHEN messages IS NULL OR len(list_filter(messages, lambda m: m IS NULL OR m.content IS NULL)) > 0 THEN NULL
  ELSE 'A chat between a curious user and an artificial intelligence assistant. ' || repeat(' ', 28)
       || 'The assistant gives helpful, detailed, and polite answers to the user''s questions. ' || repeat(' ', 28)
       || coalesce(array_to_string(list_transform(messages, lambda m:
            CASE WHEN m.role = 'user'
                 THEN repeat(' ', 28) || 'USER: '
                      || coalesce(array_to_string(list_transform(m.content, lambda p:
                           CASE WHEN p.type = 'text' THEN coalesce(p.text, 'None')
                                WHEN p.type = 'image' THEN '<image>' ELSE '' END), ''), '')
                      || repeat(' ', 28) || ' '
                 ELSE 'ASSISTANT: '
                      || coalesce(array_to_string(list_transform(m.content, lambda p:
                           CASE WHEN p.type = 'text' THEN coalesce(p.text, 'None')
                                WHEN p.type = 'image' THEN '<image>' ELSE '' END), ''), '')
                      || repeat(' ', 28) || '</s>' END), ''), '')
  END AS text
FROM ({chat_examples})
