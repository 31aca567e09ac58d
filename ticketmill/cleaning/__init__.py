"""Lazy DataFrame transformations that turn raw records into cleaned tickets."""
