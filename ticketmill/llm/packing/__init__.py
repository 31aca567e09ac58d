"""Bin-pack tokenized documents into training sequences of bounded length."""
