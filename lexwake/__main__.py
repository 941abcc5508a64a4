"""Entry point for ``python -m lexwake`` and for ``spark-submit``."""

from lexwake.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
