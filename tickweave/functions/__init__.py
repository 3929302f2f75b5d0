"""Column expressions for UTC time bucketing, strict parsing, exact decimal arithmetic and rolling statistics."""
