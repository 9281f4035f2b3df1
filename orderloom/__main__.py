"""Run with ``python -m orderloom``, or pass this file to spark-submit."""

from orderloom.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
