"""Preparing text for training language models: extraction, filtering,
de-duplication, tokenization, scoring and packing of document tables."""
