"""Input readers, output storage and lineage truncation."""
