"""Structured Streaming jobs that incrementally update tables as source files arrive.

A job processes the files added since its last run in micro-batches of bounded size, then either
exits or keeps polling. Its checkpoint is stored in its target directory.

Rows can arrive weeks late and duplicates after any delay, yet each row must count exactly once, so
no watermark could safely evict Spark's streaming state. The jobs therefore use no state store. Each
micro-batch runs as a regular Spark job over Parquet tables, relying on partial aggregation and
adaptive query execution to handle skewed keys.
"""
