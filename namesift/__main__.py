"""CLI entry point for `python -m namesift` and `spark-submit`."""

from namesift.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
