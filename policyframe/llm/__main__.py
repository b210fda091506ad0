"""CLI entry point for listing and running the corpus jobs: ``python -m policyframe.llm``."""

from policyframe.catalog import discover_jobs
from policyframe.cli import main
from policyframe.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
