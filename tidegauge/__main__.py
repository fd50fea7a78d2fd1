"""CLI entry point for `python -m tidegauge` and spark-submit."""

from tidegauge.cli import main

raise SystemExit(main())
