"""Entry point for ``python -m menumood`` and for ``spark-submit``."""

from menumood.cli import main

if __name__ == "__main__":
    main()
