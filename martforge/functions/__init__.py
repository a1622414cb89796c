"""Column expressions: business dates, calendar parts, exact money arithmetic."""
