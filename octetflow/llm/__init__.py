"""Preparing text corpora for language-model training: scoring, filtering, deduplication, formatting and packing.

Every module has an operator that takes DataFrames, and a job ``(spark, data_dir) ->
DataFrame`` that applies it to a whole table of a data folder (``documents``, ``pages``,
``conversations``, ``benchmark`` or ``labels``).
"""
