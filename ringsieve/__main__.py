"""Entry point for ``python -m ringsieve`` and ``spark-submit``."""

from ringsieve.cli import main

if __name__ == "__main__":
    main()
