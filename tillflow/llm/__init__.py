"""Preparation of language-model training data: archives, filters, deduplication, tokens and search."""
