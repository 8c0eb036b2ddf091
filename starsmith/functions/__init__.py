"""Column expressions for parsing, code mappings, amounts and dates. All of them run in the JVM."""
