"""A trained, quantised index for approximate nearest neighbour search over embeddings."""
