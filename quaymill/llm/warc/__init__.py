"""Web archive support: WARC records, WARC files and a store that deduplicates payloads."""
