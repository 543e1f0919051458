"""Training and searching a compressed index of embedding vectors."""
