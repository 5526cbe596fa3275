"""Storage and visitor reports for the delivery site's event log."""
