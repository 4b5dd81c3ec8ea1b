"""Entry point for ``python -m mixprep`` and ``spark-submit``."""

from mixprep.cli import main

if __name__ == "__main__":
    main()
