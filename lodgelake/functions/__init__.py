"""Column expressions: parsing, arithmetic, dates and text."""
