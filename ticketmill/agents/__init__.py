"""LLM agent jobs: evidence collection, classification, cost tracking and approval."""
