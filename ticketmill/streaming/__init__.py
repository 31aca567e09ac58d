"""Structured Streaming jobs with results independent of batch boundaries, replays and restarts."""
