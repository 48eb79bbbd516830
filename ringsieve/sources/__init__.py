"""Warehouse table readers and output storage."""
