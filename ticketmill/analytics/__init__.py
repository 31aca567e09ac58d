"""Business metrics over cleaned tickets."""
