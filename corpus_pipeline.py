"""Build training records from a document table: filter, deduplicate, decontaminate, mix and tokenize."""

import argparse
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tastegraph.llm import stages
from tastegraph.llm.inputs import read_corpus_table
from tastegraph.llm.token_records import require_new_folder
from tastegraph.session import build_session
from tastegraph.sources.scratch import (
    materialize,
    saved_once,
    new_scratch_path,
    scratch_scope,
)

STAGES = [
    ("language_id", stages.keep_known_languages),
    ("near_duplicates", stages.drop_near_duplicates),
    ("decontamination", stages.drop_contaminated),
    ("source_mix", stages.mix_to_weights),
    ("token_records", stages.write_tokens),
]


def run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    work_dir: str | None = None,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``data_dir`` and return a report of the records written.

    Each intermediate stage's output is saved as Parquet in the checkpoint directory and read by the next stage. Records
    are written in source-mix order to ``out_dir``, which defaults to a new directory next to the checkpoints. Documents
    are filtered to ``languages``, which defaults to all language labels in the input.

    If ``work_dir`` is set, checkpoints are persisted there under their stage names. A rerun with the same directory
    resumes after the last completed stage, even if the input has changed.
    """
    if out_dir:
        require_new_folder(spark, out_dir)
    docs = read_corpus_table(spark, data_dir, "documents")
    *transform_stages, (_, write_records) = STAGES
    stage_options = {"language_id": {"languages": languages}}
    for name, stage in transform_stages:
        path = f"{work_dir}/{name}" if work_dir else new_scratch_path(spark, name)
        with scratch_scope(spark):
            docs = saved_once(
                spark,
                path,
                partial(stage, spark, docs, data_dir, **stage_options.get(name, {})),
            )
    return materialize(write_records(spark, docs, data_dir, out_dir)).frame


def main() -> None:
    """Run the pipeline from the command line, retaining only the output records and the work directory."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out_dir", help="a new folder for the token records")
    parser.add_argument(
        "--work-dir",
        help="keep each stage's documents here, and resume from those already there",
    )
    parser.add_argument(
        "--language",
        action="append",
        help="keep only this language; may be given again",
    )
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    with scratch_scope(spark):
        records = run(spark, args.tables, args.out_dir, args.work_dir, args.language)
        print(f"{records.count()} records in {args.out_dir}")


if __name__ == "__main__":
    main()
