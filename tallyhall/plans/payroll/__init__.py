"""Payroll: hourly rates and their history, timesheets, project bonuses and salaries."""
