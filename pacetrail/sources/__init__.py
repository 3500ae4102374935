"""Readers and writers: landed history, the message feed, the zip list and serving tables."""
