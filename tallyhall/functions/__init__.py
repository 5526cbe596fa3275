"""Column expressions. All except the geodesic distance use only built-in Spark functions."""
