"""Batch jobs that apply operators and write to a store. Each is safe to retry after a failure."""
