"""Readers for landed files, reference files and data providers, and the CSV export."""
