"""Preparation of text corpora for language-model training: cleaning, filtering, deduplication, scoring, packing and sharding."""
