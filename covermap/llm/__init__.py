"""Operators for preparing language-model training data: search, deduplication, filtering, mixing, encoding."""
