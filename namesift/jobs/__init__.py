"""Batch jobs that read, validate, transform and write data. All can be rerun after interruption."""
