"""CLI entry point for ``python -m bankstrata`` and spark-submit."""

from bankstrata.cli import main

if __name__ == "__main__":
    main()
