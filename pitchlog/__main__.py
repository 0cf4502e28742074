"""CLI entry point for ``python -m pitchlog`` and ``spark-submit``."""

from pitchlog.cli import main

if __name__ == "__main__":
    main()
