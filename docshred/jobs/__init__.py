"""Batch jobs that read an input and write tables to an output directory."""
