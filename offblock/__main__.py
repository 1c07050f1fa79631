"""CLI entry point. Run ``python -m offblock --help``, or pass this file to spark-submit."""

from offblock.cli import main

if __name__ == "__main__":
    main()
