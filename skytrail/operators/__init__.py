"""Analyses as pure functions from DataFrames to DataFrames."""
