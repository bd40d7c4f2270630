"""Preparation of text corpora for language-model training.

Deduplication, source mixing, language and toxicity models, URL filtering,
sharding, token files and sequence packing, each a function from a documents
table to a result table. Executors import this package, so install it there
or ship it with ``spark.submit.pyFiles``.
"""
