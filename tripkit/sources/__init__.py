"""Readers, loaders, catalog tables and writers."""
