"""I/O for reading source tables and files and publishing results."""
