"""Chunking, retrieval and question answering over FAQ pages."""
