"""Table schemas, readers for the store tables, and CSV parsing."""
