"""Run one corpus job from the command line: ``python -m sitegauge.llm``."""

import argparse
from collections.abc import Sequence

from sitegauge.cli import find_jobs
from sitegauge.session import build_session
from sitegauge.sinks.files import write_parquet


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named in ``argv``, which defaults to the command-line arguments."""
    jobs = find_jobs(["llm"])
    parser = argparse.ArgumentParser(
        prog="sitegauge.llm", description="Run one corpus job and store its result."
    )
    parser.add_argument("job", choices=list(jobs))
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and embeddings"
    )
    parser.add_argument("output", help="the Parquet table to write")
    args = parser.parse_args(argv)
    write_parquet(jobs[args.job](build_session(), args.data_dir), args.output)


if __name__ == "__main__":
    main()
