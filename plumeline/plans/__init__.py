"""Batch jobs that read inputs, apply the models and write the results."""
