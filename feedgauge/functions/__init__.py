"""Column expressions for date arithmetic, ratios, hashing, tail probabilities and message formatting."""
