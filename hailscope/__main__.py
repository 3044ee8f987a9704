"""CLI entry point for ``python -m hailscope`` and spark-submit."""

from hailscope.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
