"""Readers and writers: input tables, CSV and ZIP exports, databases and published tables."""
