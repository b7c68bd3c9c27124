"""Column expressions: JSON records, URLs, times, tokens and money."""
