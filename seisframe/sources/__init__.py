"""Readers for the stored tables and for raw catalog and signal CSV files."""
