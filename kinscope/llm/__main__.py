"""Command-line entry point for the corpus jobs: `python -m kinscope.llm --help`."""

from kinscope.cli import main
from kinscope.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
