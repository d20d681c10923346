"""Column expressions: all built-in Spark functions, evaluated inside whole-stage codegen."""
