"""Column expressions for dates, codes, amounts and error metrics. All of them run inside the JVM."""
