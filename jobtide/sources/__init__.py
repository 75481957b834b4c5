"""Reading and publishing tables, CSV exports and intermediate results."""
