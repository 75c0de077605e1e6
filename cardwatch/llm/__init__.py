"""Preparing a text corpus for language-model training: scoring, deduplication, packing, archives."""
