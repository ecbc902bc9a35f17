"""CLI entry point for ``python -m claimsift`` and ``spark-submit claimsift/__main__.py``."""

from claimsift.cli import main

raise SystemExit(main())
