"""Readers and writers for staging, the warehouse, CSV files and scratch storage."""
