"""Column expressions. Those needed in catalog view definitions are built as SQL strings."""
