"""Column expressions for text, numbers, dates and delimited lines. All run inside the JVM."""
