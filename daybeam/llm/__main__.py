"""Entry point for corpus reports: ``python -m daybeam.llm REPORT INPUT_DIR [NAME=VALUE ...]``."""

from daybeam.cli import main
from daybeam.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
