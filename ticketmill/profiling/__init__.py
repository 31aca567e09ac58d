"""Exact, sample-based and sketch-based column profiling.

The profilers accept any table and analyze its business columns as strings in a single scan.
"""
