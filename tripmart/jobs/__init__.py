"""Batch jobs: each reads a source, applies plans and operators, and writes tables or files."""
