"""Batch jobs that apply operators, then write and validate the results."""
