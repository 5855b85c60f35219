"""Batch jobs that write the silver and gold tables. Each is safe to rerun after a failure."""
