"""CLI entry point: ``python -m buycast``."""

from buycast.cli import main

if __name__ == "__main__":
    main()
