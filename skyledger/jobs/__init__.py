"""Batch jobs that take input and output locations and write their results."""
