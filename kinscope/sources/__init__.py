"""Readers and writers for source tables, databases, feature files and saved results."""
