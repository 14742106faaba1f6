"""Preparing text corpora for language-model training: archives, tokens, filters, duplicates, packing."""
