"""Column expressions: amounts, periods and text."""
