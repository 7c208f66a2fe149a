"""Entry point for ``python -m docglean`` and ``spark-submit``."""

from docglean.cli import main

if __name__ == "__main__":
    main()
