"""Run a corpus job on a directory of tables and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shoptrail.llm import jobs
from shoptrail.spark import build_session

JOBS = (
    jobs.page_texts,
    jobs.document_fingerprints,
    jobs.near_duplicates,
    jobs.deduplicated_passages,
    jobs.quality_scores,
    jobs.quality_outliers,
    jobs.pseudonymized_documents,
    jobs.source_mix,
    jobs.shard_manifest,
    jobs.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    parser = argparse.ArgumentParser(prog="shoptrail.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("tables", help="the folder of the input tables")
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"shoptrail {args.job.__name__}"
    )
    args.job(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
