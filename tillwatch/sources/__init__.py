"""Readers and writers for input tables, CSV directories, the operational database and results."""
