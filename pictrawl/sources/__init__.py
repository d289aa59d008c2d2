"""Readers that load tables, directories and files into DataFrames with explicit schemas."""
