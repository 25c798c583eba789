"""Entry point for ``python -m quarterbook``."""

from quarterbook.cli import main

raise SystemExit(main())
