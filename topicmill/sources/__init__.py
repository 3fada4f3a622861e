"""Readers and writers for tables, text files and directory trees."""
