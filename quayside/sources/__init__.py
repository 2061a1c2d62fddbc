"""I/O for input tables, files, feeds, remote services and committed outputs."""
