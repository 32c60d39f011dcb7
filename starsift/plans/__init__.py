"""Batch jobs that chain operators, write the results and report run metrics."""
