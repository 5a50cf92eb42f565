"""Column expressions: text parsing, exact money arithmetic, JSON records."""
