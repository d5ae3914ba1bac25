"""Operators that prepare training text: filtering, deduplication, mixing, tokenising and search."""
