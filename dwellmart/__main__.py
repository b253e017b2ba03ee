"""CLI entry point for `python -m dwellmart` and `spark-submit`."""

from dwellmart.cli import main

if __name__ == "__main__":
    main()
