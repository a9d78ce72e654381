"""Readers: declared table schemas, landed files, relational databases and file-system checks."""
