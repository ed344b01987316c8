"""Column expressions: field splitting, normalization, parsing and formatting."""
