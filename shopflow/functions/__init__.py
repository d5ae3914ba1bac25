"""Column expressions and the item-text parser."""
