"""Column expressions that parse and format scalar values."""
