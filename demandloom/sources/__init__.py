"""I/O for input tables, CSV files, job output folders and tables that support upserts."""
