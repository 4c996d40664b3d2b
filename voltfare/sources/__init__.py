"""Schemas, readers and writers for job input and output tables and files."""
