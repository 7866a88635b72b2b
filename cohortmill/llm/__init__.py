"""Text corpus preparation for LLM training: filtering, deduplication, formatting, tokenization and sharding."""
