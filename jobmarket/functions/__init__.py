"""Column expressions: text, locations, roles and page screens."""
