"""Entry point for ``python -m packlens`` and for ``spark-submit``."""

from packlens.cli import main

if __name__ == "__main__":
    main()
