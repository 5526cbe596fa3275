"""Cafe chain pipelines: daily report ingestion and analytics on checks, managers, menus and locations."""
