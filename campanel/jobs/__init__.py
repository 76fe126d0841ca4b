"""Batch jobs that publish files or update stored tables. Each is safe to rerun after an interruption."""
