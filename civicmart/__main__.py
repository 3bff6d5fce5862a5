"""Entry point for ``python -m civicmart`` and ``spark-submit``."""

from civicmart.cli import main

if __name__ == "__main__":
    main()
