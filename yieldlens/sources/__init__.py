"""Declared-schema scans of the landed tables and the warehouse store."""
