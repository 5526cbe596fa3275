"""Data quality checks that validate the input tables against their expected constraints."""
