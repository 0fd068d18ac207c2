"""Column expressions: parsing, formatting, ratings, bands and identifiers."""
