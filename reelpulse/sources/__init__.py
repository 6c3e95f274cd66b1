"""Source readers and writers of tracker tables."""
