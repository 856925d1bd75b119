"""Batch analytics for vintages, curves, bonds, futures and options across all instruments."""
