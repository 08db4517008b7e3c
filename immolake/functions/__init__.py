"""Column expression helpers that accept columns or column names and are evaluated in the JVM."""
