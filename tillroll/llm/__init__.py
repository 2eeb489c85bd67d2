"""Corpus preparation for language-model training: cleaning, deduplication, archives and packing."""
