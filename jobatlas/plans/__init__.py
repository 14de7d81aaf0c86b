"""Batch jobs that each read one layer, write the next and report the results."""
