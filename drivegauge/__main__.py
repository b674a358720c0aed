"""Entry point for ``python -m drivegauge`` and ``spark-submit``."""

from drivegauge.cli import main

main()
