"""CLI entry point for `python -m logtimeline`."""

from logtimeline.cli import main

main()
