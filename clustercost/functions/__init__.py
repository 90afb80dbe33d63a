"""Column expressions using Spark built-ins. Malformed input returns null instead of raising."""
