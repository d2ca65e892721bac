"""Readers and writers for tables, directory trees, topics, and the label, annotation and log formats."""
