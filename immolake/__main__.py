"""CLI entry point for ``python -m immolake`` and ``spark-submit``."""

from immolake.cli import main

if __name__ == "__main__":
    main()
