"""Readers for files, databases and paginated APIs."""
