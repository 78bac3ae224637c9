"""Preparation of text corpora for language-model training: filtering,
deduplication, tokenizing, scoring and packing of a ``documents`` table."""
