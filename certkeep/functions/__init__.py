"""Column expressions that use only built-in Spark functions, so they support whole-stage codegen."""
