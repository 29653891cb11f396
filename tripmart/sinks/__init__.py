"""Writers for tables, exported files and databases."""
