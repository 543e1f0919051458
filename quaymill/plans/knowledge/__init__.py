"""Named entity recognition, plus community detection and PageRank search on the knowledge graph."""
