"""Tests for the ticketmill package."""
