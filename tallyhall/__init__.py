"""PySpark jobs for four businesses: car sales, a cafe chain, payroll and food delivery."""
