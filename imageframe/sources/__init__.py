"""Readers that load tables, folders and tar archives into DataFrames."""
