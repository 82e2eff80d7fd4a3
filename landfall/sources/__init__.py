"""Readers and writers for input directories, delimited text, SAS files, databases and stored tables."""
