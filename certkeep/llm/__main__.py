"""CLI entry point for the corpus jobs: ``python -m certkeep.llm JOB --input FOLDER``."""

from certkeep.cli import main

raise SystemExit(main(subjects=["llm"]))
