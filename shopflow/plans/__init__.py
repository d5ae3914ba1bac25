"""Table builders for the silver and gold layers, metrics and incremental loads."""
