"""Batch jobs that maintain stored tables and models. Each is safe to interrupt and rerun."""
