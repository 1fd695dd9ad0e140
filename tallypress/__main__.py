"""Entry point for ``python -m tallypress`` and ``spark-submit``."""

from tallypress.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
