"""Operators for preparing language-model training data: filters, near-duplicates, tokens, shards."""
