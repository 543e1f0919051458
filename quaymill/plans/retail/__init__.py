"""Retail feeds: ingestion, the current sales table, the feature table and reports."""
