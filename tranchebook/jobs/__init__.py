"""Batch jobs that read inputs, run the plans and write their results."""
