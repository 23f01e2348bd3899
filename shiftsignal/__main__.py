"""CLI entry point, also used as the ``spark-submit`` application script."""

from shiftsignal.cli import main

main()
