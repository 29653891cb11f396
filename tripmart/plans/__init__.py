"""Warehouse models and reports, implemented as DataFrame transformations."""
