"""Text corpus and embedding preparation for LLM training: filtering, deduplication, tokenization and search."""
