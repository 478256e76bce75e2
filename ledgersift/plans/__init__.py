"""Batch jobs that chain operators, persist their results and are safe to rerun."""
