"""Column expressions for JSON, HTML, text, qualifiers and football domain logic."""
