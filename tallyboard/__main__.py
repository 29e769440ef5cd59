"""Entry point for ``spark-submit`` and ``python -m tallyboard``."""

from tallyboard.cli import main

if __name__ == "__main__":
    main()
