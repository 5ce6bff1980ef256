"""Entry point for ``python -m courtline.llm``."""

from courtline.llm.cli import main

if __name__ == "__main__":
    main()
