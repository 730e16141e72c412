"""Entry point for ``python -m spendlens`` and ``spark-submit``."""

from spendlens.cli import main

if __name__ == "__main__":
    main()
