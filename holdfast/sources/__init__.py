"""I/O for reading raw exports and for writing and reading job results."""
