"""Reusable DataFrame operators: dedup, skew-tolerant sessionisation, type-2 runs, sketches."""
