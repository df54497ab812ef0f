"""Readers for landed files and lookups, and table storage."""
