"""Command-line entry point for running a corpus job."""

from quayside.cli import main
from quayside.llm import jobs, text_jobs

if __name__ == "__main__":
    main(modules=[jobs, text_jobs])
