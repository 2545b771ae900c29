"""Batch jobs that read, validate and write data. Each is idempotent and safe to rerun after an interruption."""
