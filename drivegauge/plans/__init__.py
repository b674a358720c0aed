"""Batch jobs that read input data, chain operators and publish the results."""
