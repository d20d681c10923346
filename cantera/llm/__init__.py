"""Operators that prepare text for training language models: duplicates, mixing, packing, labels, secrets."""
