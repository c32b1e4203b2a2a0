"""LLM training data preparation: cleaning, deduplication, mixing and packing."""
