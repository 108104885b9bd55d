"""Column expressions for the business rules, using only built-in Spark functions (no UDFs)."""
