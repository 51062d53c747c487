"""CLI entry point for ``python -m estiva`` and ``spark-submit``."""

from estiva.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
