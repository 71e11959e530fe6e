"""CLI entry point for ``python -m perdiem`` and ``spark-submit``."""

from perdiem.cli import main

if __name__ == "__main__":
    main()
