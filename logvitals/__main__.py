"""Entry point for ``python -m logvitals`` and ``spark-submit``."""

from logvitals.cli import main

if __name__ == "__main__":
    main()
