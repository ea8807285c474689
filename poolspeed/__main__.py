"""CLI entry point for ``python -m poolspeed`` and ``spark-submit``."""

from poolspeed.cli import main

main()
