"""Column expressions: parsing raw text and encoding messages."""
