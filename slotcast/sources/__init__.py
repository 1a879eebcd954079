"""Readers and writers for input tables, CSV files, incoming text files and stored tables."""
