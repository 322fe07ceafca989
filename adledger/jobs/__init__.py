"""Batch jobs that modify stored tables. Each job is safe to rerun after an interruption."""
