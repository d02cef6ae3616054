"""CLI entry point: ``python -m tallyguard --help``."""

from tallyguard.cli import main

main()
