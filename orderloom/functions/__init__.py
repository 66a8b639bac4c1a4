"""Column expressions for text, numbers, money, dates and CSV fields."""
