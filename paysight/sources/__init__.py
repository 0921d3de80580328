"""Readers and writers for transaction tables and delivered CSV files."""
