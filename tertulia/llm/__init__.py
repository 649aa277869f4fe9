"""Operators for preparing language-model training data: scoring, search, filtering, de-duplication, encoding and packing."""
