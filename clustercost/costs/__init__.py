"""Cost reports and what-if estimates."""
