"""Load, model and analyse taxi trip records with PySpark."""

__version__ = "0.2.0"
