"""Prepare LLM training data from a document corpus: filtering, deduplication, tokenization and sharding.

Nothing else in the library depends on this subpackage.
"""
