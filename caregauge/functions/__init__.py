"""Column expressions for text, dates, scores and problem sets."""
