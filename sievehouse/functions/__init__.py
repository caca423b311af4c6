"""Column expressions. All use native Spark functions and propagate nulls unless documented otherwise."""
