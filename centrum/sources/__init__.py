"""Readers and writers: project tables, point lines and saved centre text."""
