"""Text corpus preparation for language model training: scoring, deduplication, mixing and packing."""
