"""Corpus preparation for language-model training: packaging, scoring, filtering, de-duplication, search and packing."""
