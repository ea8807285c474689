"""Batch jobs that write results under an output location and are safe to rerun."""
