"""Whole jobs and table-level queries, each a function of ``(spark, data_dir)`` or of paths."""
