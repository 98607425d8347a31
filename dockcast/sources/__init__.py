"""Readers and writers for tables, trip files, landed documents and databases."""
