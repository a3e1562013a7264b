"""Preparation of text corpora for language-model training: filters, de-duplication, scoring, packing."""
