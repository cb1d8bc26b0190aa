-- Both example splits, tagged with their split name.
SELECT 'train' AS split, example_id, messages, images FROM chat_train
UNION ALL
SELECT 'eval' AS split, example_id, messages, images FROM chat_eval
