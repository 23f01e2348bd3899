"""Batch jobs that compose operators and write the results to a warehouse."""
