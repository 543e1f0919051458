"""FAQ bot pipelines: indexing, retrieval, answer generation, evaluation and the knowledge graph."""
