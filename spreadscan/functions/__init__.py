"""Column expressions: time, prices, exact decimals and strict JSON."""
