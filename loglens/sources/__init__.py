"""Readers and writers: stored tables, JSON-lines deliveries and published trees."""
