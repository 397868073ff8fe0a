"""Batch jobs that read files or tables, write results and log a summary."""
