"""Column expressions that compile to JVM code and never trigger a shuffle."""
