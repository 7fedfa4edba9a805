"""Readers and writers for input tables, collar sheet folders, job outputs and batch-updated tables."""
