"""Preparing a text corpus for language-model training: cleaning, deduplication, mixing, packing."""
