"""Batch jobs that apply operators to their inputs, write to a warehouse and report results."""
