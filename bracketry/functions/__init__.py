"""Column expressions: exact money arithmetic, category text folding, UTC time helpers."""
