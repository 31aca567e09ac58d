"""Batch jobs that maintain a warehouse's bronze, silver and gold tables and log every run."""
