"""Near-duplicate document detection based on word n-gram similarity."""
