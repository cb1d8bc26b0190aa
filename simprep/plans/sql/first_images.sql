-- The first image of each example, passed through.
SELECT split, example_id, images[1].bytes AS image_bytes, images[1].path AS image_path
FROM ({chat_examples})
