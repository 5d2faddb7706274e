"""Column expressions: dates, text normalisation and distribution functions."""
