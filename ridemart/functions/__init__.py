"""Column expressions shared by the table operators (all Spark built-ins)."""
