"""Readers and writers for tables, text files, descriptors, models and resumable job outputs."""
