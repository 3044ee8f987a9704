"""Batch jobs that publish tables to an output directory. Each is safe to interrupt and rerun."""
