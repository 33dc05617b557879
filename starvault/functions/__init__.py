"""Column expressions for parsing text, monetary amounts, dates and CSV records."""
