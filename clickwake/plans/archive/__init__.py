"""Writing, reading and maintaining the tracker archive."""
