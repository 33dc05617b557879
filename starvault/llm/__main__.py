"""Run a corpus operator with its production settings on a folder of tables and write the result."""

import argparse
from collections.abc import Sequence

from starvault.llm import queries
from starvault.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        queries.page_texts,
        queries.toxicity_scores,
        queries.pseudonymised_texts,
        queries.secret_findings,
        queries.exact_copies,
        queries.near_copies,
        queries.document_fingerprints,
        queries.texts_without_repeats,
        queries.mixture_rates,
        queries.packed_sequences,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m starvault.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name}: {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the names below"
    )
    parser.add_argument(
        "--tables",
        required=True,
        help="folder with documents.parquet, pages and labels",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the result, as Parquet"
    )
    parser.add_argument(
        "--scratch",
        help="folder that all executors reach, if spark.checkpoint.dir is unset",
    )
    args = parser.parse_args(argv)

    spark = build_session()
    if args.scratch and not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(args.scratch)
    JOBS[args.job](spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
