"""Column expressions for text, money, dates, keys and business rules."""
