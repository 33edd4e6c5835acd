"""Entry point for ``python -m tillstar`` and for ``spark-submit``."""

from tillstar.cli import main

raise SystemExit(main())
