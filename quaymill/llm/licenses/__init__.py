"""License notice detection in documents."""
