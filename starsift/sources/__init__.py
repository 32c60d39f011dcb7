"""Readers and writers for feed dumps, CSV exports, stored tables and databases."""
