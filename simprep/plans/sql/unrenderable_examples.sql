-- Examples that cannot be rendered, with the reason.
SELECT split, example_id,
       CASE WHEN messages IS NULL THEN 'null_messages' ELSE 'null_content' END AS reason
FROM ({chat_examples})
WHERE messages IS NULL OR len(list_filter(messages, lambda m: m IS NULL OR m.content IS NULL)) > 0
