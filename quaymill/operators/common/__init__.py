"""General-purpose operators shared across domains."""
