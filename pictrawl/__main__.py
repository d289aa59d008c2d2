"""Entry point for ``python -m pictrawl`` and ``spark-submit``."""

from pictrawl.cli import main

if __name__ == "__main__":
    main()
