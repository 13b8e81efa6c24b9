"""The entry point for ``python -m cropledger`` and for ``spark-submit``."""

from cropledger.cli import main

if __name__ == "__main__":
    main()
