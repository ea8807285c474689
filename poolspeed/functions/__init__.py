"""Column expressions and SQL functions: speeds, amortization and validation rules."""
