"""Column expressions for text, money, dates, classification and display formats."""
