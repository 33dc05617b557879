"""Entry point for ``python -m starvault`` and ``spark-submit``."""

from starvault.cli import main

if __name__ == "__main__":
    main()
