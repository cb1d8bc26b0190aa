-- Rendered training string per example.
SELECT split, example_id, text FROM ({rendered_examples})
