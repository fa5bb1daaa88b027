"""Readers and writers for input tables, text files, containers and persisted tables."""
