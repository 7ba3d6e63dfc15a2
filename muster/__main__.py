"""Entry point for ``python -m muster``."""

from muster.cli import main

raise SystemExit(main())
