"""Batch jobs that run operators and write their output. All are safe to rerun after a failure."""
