"""Schema definitions and I/O for tables, CSV files and reports."""
