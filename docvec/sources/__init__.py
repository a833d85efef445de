"""Table definitions, atomic commits and scratch storage on any Hadoop file system."""
