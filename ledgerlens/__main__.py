"""Entry point for ``python -m ledgerlens`` and for ``spark-submit``."""

from ledgerlens.cli import main

if __name__ == "__main__":
    main()
