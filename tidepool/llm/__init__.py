"""Preparing text corpora for language-model training: deduplication, filtering, scanning, tokens and packing."""
