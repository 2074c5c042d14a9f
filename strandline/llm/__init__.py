"""Preparation of text corpora for language-model training: filtering,
deduplication, decontamination, tokenising, packing and sharding."""
