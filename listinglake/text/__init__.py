"""Text search and similarity for listings."""
