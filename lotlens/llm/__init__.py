"""Corpus preparation for language-model training.

Each module holds one operator over a table of documents: language
identification, quality scoring and rules, licence search, near-duplicate
grouping, repeated-passage removal, benchmark decontamination, source mixing,
shard placement and a page archive. ``jobs`` has the runnable
``job(spark, base_dir)`` functions.
"""
