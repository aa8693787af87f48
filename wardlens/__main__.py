"""Entry point for ``python -m wardlens`` and for ``spark-submit``."""

from wardlens.cli import main

if __name__ == "__main__":
    main()
