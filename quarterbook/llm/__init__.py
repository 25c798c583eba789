"""Text corpus preparation for language models: archives, filtering, deduplication, scoring, tokenization and packing."""
