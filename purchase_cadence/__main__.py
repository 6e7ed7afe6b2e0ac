"""CLI entry point: `python -m purchase_cadence --help`."""

from purchase_cadence.cli import main

raise SystemExit(main())
