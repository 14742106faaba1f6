"""Column expressions: text decoding, tokenising and per-document term frequencies."""
