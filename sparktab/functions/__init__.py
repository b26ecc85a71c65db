"""Column expressions: text clean-up, titles, family size, hashes, quantiles and bins."""
