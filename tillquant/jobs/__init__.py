"""Batch jobs that read inputs, apply operators, write outputs and log a summary."""
