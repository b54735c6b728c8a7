"""Column expressions for parsing manually entered fields and applying row-level business rules."""
