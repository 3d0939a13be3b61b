"""Readers and writers: landed tables, topic records, the event archive."""
