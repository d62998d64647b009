"""Column expressions for cleaning and deriving readings; all built-in, JVM-side."""
