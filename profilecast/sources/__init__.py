"""Readers and writers for input tables, contact CSVs and job state directories."""
