"""Business jobs, with one package per domain.

Each package has DataFrame transformations that implement the logic, a `queries` module that runs
them on an input directory, and a `sql` module with independent reference queries for testing.
"""
