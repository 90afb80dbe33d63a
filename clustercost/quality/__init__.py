"""Data quality checks for input problems that would silently produce incorrect estimates."""
