"""Column expressions for timestamps, validation, derived metrics, geometry and linear algebra."""
