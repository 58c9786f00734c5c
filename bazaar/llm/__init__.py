"""Text preparation for language-model training: scoring, deduplication, mixing, packing, search.

Every operator takes and returns Spark DataFrames. Work on texts runs on Arrow batches
inside Spark tasks; partitioning, shuffles and joins are Spark's.
"""
