"""Entry point for ``python -m rulescreen`` and ``spark-submit``."""

from rulescreen.cli import main

if __name__ == "__main__":
    main()
