"""Preparing text corpora for training: extraction, filtering, de-duplication,
search, secret scanning, tokenizing and packing."""
