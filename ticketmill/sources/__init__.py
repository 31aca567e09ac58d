"""Input file readers and table storage for job output."""
