"""Column expressions for parsing flight records and deriving values from them."""
