"""Models trained on ticket data, with no dependency on a hosted service."""
