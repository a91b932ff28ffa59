"""CLI entry point for running corpus jobs via ``python -m hearthline.llm`` or ``spark-submit``."""

from hearthline.cli import main
from hearthline.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
