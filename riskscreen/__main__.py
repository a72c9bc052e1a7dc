"""Entry point for ``python -m riskscreen`` and ``spark-submit``."""

from riskscreen.cli import main

if __name__ == "__main__":
    main()
