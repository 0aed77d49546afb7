"""Command-line interface for the corpus jobs. Run ``python -m wardlens.llm --help`` for usage."""

import argparse
from collections.abc import Sequence

from wardlens.llm import queries
from wardlens.session import get_session

# Maps each job to a description of its --files directory, or None if it has none.
JOBS = {
    queries.quality_scores: None,
    queries.simhash_near_duplicates: None,
    queries.embedding_near_duplicates: None,
    queries.repeated_passages: None,
    queries.benchmark_contamination: None,
    queries.pseudonymised_documents: None,
    queries.packed_sequences: None,
    queries.token_counts: "the cache of counts, which later runs use again",
    queries.token_file_round_trip: "the token files",
    queries.warc_round_trip: "the archives",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardlens.llm", description="Prepare text corpora for training, on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for job, files_help in JOBS.items():
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("data_dir", help="the folder of Parquet tables")
        subparser.add_argument(
            "--output",
            help="a new folder for the result; without it, the first rows are shown",
        )
        if files_help:
            subparser.add_argument("--files", help=f"the folder for {files_help}")
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    paths = (
        [options.data_dir, options.files] if "files" in options else [options.data_dir]
    )
    result = options.job(get_session(options.master), *paths)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=64)


if __name__ == "__main__":
    main()
