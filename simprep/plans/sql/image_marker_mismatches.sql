-- Rendered examples whose image markers and images differ in number.
SELECT split, example_id,
       CAST((length(text) - length(replace(text, '<image>', ''))) / 7 AS INTEGER) AS n_markers,
       CAST(coalesce(len(images), 0) AS INTEGER) AS n_images
FROM ({rendered_examples})
WHERE text IS NOT NULL
  AND (length(text) - length(replace(text, '<image>', ''))) / 7 <> coalesce(len(images), 0)
