"""Column expressions: each maps columns to a column and runs inside the JVM."""
