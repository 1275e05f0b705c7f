"""Entry point for ``python -m rallyline`` and ``spark-submit``."""

from rallyline.cli import main

main()
