"""Batch ingestion of landed data into raw tables, and the models built on those tables."""
