"""CLI entry point for the training data commands: ``python -m tallymill.llm``."""

from tallymill.cli import main
from tallymill.llm.commands import COMMANDS

if __name__ == "__main__":
    main(commands=COMMANDS)
