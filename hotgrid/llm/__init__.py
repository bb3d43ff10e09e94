"""Operators for preparing language-model training data: deduplication, tokens, language, packing."""
