"""Readers for stored tables, incoming workbooks and CSV files, and JSON feed responses."""
