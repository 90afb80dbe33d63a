"""Spot market price reports. Each takes the output of ``quotes.get_valid_quotes`` as input."""
