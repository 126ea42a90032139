"""Entry point for ``python -m fleetjolt`` and ``spark-submit``."""

from fleetjolt.cli import main

main()
