"""Column expressions. Each business rule is defined here once, and all of them run in the JVM."""
