"""CLI entry point: ``python -m tillworks <job> <input_dir> [<output_dir>] [--option value ...]``."""

from collections.abc import Sequence

from tillworks.command_line import run_job
from tillworks.plans import all_jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the retail job specified by the command-line arguments."""
    run_job(
        "tillworks", "Retail and churn analytics on Apache Spark.", all_jobs(), argv
    )


if __name__ == "__main__":
    main()
