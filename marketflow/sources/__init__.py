"""Schemas and storage for the tables and logs that jobs read and write."""
