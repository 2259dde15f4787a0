"""CLI entry point for `python -m scorewire` and `spark-submit`."""

from scorewire.cli.main import main

if __name__ == "__main__":
    main()
