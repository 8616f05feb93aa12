"""Batch jobs that persist their results. Every job is idempotent and safe to rerun after an interruption."""
