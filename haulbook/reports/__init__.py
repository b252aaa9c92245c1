"""Profit reports, chart datasets, trip comparison and insights."""
