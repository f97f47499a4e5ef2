"""Warehouse steps composed from the operators."""
