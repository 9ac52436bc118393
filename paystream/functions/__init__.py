"""Column expressions: message decoding, amounts, times and formatting."""
