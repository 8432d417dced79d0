"""Preparing text corpora for language-model training: scans, filters, deduplication, mixing and packing."""
