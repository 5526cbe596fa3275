"""Food delivery: orders, payments, customers, the dish catalogue and their reports."""
