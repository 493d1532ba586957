"""Command-line entry point."""

from shapegrid.cli import main

if __name__ == "__main__":
    main()
