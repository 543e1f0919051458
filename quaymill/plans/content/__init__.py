"""Content operations: publishing posts for the topic sheet, and reviewing their quality."""
