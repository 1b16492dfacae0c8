"""I/O for input tables, text files, scratch space and tables maintained by jobs."""
