"""Batch jobs that read inputs, apply the plans and maintain the lakehouse tables."""
