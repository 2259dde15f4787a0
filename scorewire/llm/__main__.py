"""Prepare an archive's text tables for language model training."""

from argparse import ArgumentParser
from collections.abc import Sequence

from scorewire.cli import main as cli
from scorewire.llm import queries

JOBS = (
    queries.document_toxicity,
    queries.document_languages,
    queries.url_verdicts,
    queries.exact_copies,
    queries.near_copies,
    queries.repeated_passages,
    queries.benchmark_leaks,
    queries.formatted_chats,
    queries.document_tokens,
    queries.document_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query. The master and all Spark settings come from `spark-submit`."""
    parser = ArgumentParser(prog="scorewire.llm", description=__doc__)
    cli.add_job_commands(parser, {job.__name__: job for job in JOBS})
    cli.main(argv, parser)


if __name__ == "__main__":
    main()
