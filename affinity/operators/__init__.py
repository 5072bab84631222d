"""Transformations from DataFrames to DataFrames. Iterative ones run jobs when they are called."""
