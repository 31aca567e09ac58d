"""Shared utilities for corpus operators: tokenization, hashing and Spark execution helpers."""
