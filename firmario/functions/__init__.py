"""Column expressions for text matching, value parsing, registry IDs and HTML link extraction."""
