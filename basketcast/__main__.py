"""CLI entry point for ``python -m basketcast`` and ``spark-submit``."""

from basketcast.cli import main

main()
