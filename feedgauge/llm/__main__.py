"""CLI entry point for the corpus jobs: `python -m feedgauge.llm JOB LOCATION [options]`."""

from feedgauge.cli import main
from feedgauge.jobs import discover_jobs
from feedgauge.llm import jobs

main(jobs=discover_jobs(jobs))
