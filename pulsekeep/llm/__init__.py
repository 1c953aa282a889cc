"""Text corpus preparation for training: scoring, deduplication, mixing, packing, sharding and search.

The operators take DataFrames of documents with an integer ``doc_id`` and a ``text`` column. Each module
implements one operator and documents its edge cases. Nothing else in pulsekeep imports this package.
"""
