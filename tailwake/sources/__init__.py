"""Readers and writers for input tables, topics, stored tables and text files."""
