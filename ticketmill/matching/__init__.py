"""Duplicate detection and fuzzy matching for records, labels and names."""
