"""Readers and writers for tables, files, databases and scratch space."""
