"""Training data preparation for language models: filtering, deduplication, tokenization, sharding and packing.

Operators take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column. Nothing else in
textlens imports this package.
"""
