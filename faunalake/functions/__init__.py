"""Column expressions for strict JSON decoding and for parsing URLs and object paths."""
