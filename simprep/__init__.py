"""Set-similarity joins and chat training-data preparation as Spark DataFrame jobs.

Two families of work live here:

* an exact Jaccard threshold self-join over item sets (purchase baskets), built from
  prefix, length and positional filters so it never compares all pairs, and
* preparation of image-and-text chat examples for training: rendering, image pairing,
  tokenisation, deterministic sharding, batching, padding and label masking.

Every public function takes and returns DataFrames (or Columns) and runs on the
caller's SparkSession.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
