"""Readers and writers for input tables, delivered files, submissions and stored tables."""
