"""CLI entry point for ``python -m shelfworth``."""

from shelfworth.cli import main

if __name__ == "__main__":
    main()
