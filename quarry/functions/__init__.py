"""Column expressions for money, text and dates, and shapes for callers' own Python logic."""
