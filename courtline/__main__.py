"""Entry point for ``python -m courtline`` and ``spark-submit``."""

from courtline.cli import main

if __name__ == "__main__":
    main()
