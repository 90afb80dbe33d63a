"""Prepare a corpus for training: filter, deduplicate, sanitise and pack its documents."""

import argparse

from pyspark.sql import DataFrame, SparkSession

from clustercost.llm import stages
from clustercost.session import build_session

STAGES = [
    ("quality_rules", stages.keep_unrepetitive),
    ("near_dedup", stages.keep_one_of_each_group),
    ("substring_dedup", stages.cut_repeated_passages),
    ("pii", stages.mask_personal_data),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents in a data folder, and return the packed sequences."""
    return stages.run_stages(spark, sf_dir, STAGES)


def main() -> None:
    """Run the pipeline over a data folder, and write the output of every stage."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="a folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="gets a Parquet folder for each stage"
    )
    parser.add_argument(
        "--run", default="", help="a name by which a stopped run can be resumed"
    )
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    stages.run_stages(spark, args.data, STAGES, args.output, args.run)


if __name__ == "__main__":
    main()
