"""CLI entry point for `python -m framewell` and `spark-submit`."""

from framewell.cli import main

raise SystemExit(main())
