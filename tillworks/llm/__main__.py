"""CLI entry point: ``python -m tillworks.llm <job> <input_dir> [<output_dir>] [--option value ...]``."""

from collections.abc import Sequence

from tillworks.command_line import run_job
from tillworks.llm import queries

JOBS = (
    queries.toxicity_scores,
    queries.quality_verdicts,
    queries.document_languages,
    queries.language_model_scores,
    queries.near_duplicate_documents,
    queries.near_duplicate_embeddings,
    queries.url_verdicts,
    queries.archived_pages,
    queries.source_mix,
    queries.token_digests,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the corpus job selected by the command-line arguments."""
    run_job(
        "tillworks.llm",
        "Preparing text corpora on Apache Spark.",
        {job.__name__: job for job in JOBS},
        argv,
    )


if __name__ == "__main__":
    main()
