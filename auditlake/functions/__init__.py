"""Column expressions for JSON, object keys, timestamps and IP addresses. All run in the JVM."""
