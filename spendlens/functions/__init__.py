"""Column expressions for dates, weeks, names and measures. All are evaluated natively in the JVM."""
