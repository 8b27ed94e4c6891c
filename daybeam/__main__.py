"""Entry point for ``python -m daybeam`` and ``spark-submit``."""

from daybeam.cli import main

if __name__ == "__main__":
    main()
