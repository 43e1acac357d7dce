"""I/O for files, catalog tables, the fare service and databases."""
