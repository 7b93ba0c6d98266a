"""Batch jobs that compose operators and models and write tables to an output directory."""
