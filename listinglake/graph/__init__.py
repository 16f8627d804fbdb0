"""Graph analyses of the relationships between listings."""
