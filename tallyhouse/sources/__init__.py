"""Reading landing feeds and reading, writing and maintaining stored tables."""
