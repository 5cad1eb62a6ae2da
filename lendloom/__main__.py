"""Entry point for ``python -m lendloom`` and ``spark-submit``."""

from lendloom.cli import main

if __name__ == "__main__":
    main()
