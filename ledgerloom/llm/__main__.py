"""Entry point for ``python -m ledgerloom.llm``."""

from ledgerloom.llm.cli import main

if __name__ == "__main__":
    main()
