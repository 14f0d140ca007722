"""CLI entry point for `python -m tallywing` and spark-submit."""

from tallywing.cli import main

if __name__ == "__main__":
    main()
