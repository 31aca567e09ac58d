"""Quality filtering with heuristic rules and gradient-boosted trees over document statistics."""
