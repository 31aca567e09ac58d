"""CLI entry point for ``python -m ticketmill``."""

from ticketmill.cli import main

main()
