"""Command-line entry point for the corpus jobs: ``python -m topicmill.llm JOB [options]``."""

from topicmill.cli import main
from topicmill.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
