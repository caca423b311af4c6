"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. All but the last preserve the
input schema. Filtering stages also drop rows with a null ``doc_id`` and deduplicate on ``doc_id``, keeping the row
with the maximum text value. An empty input produces an empty output.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievehouse.llm.cli import start_job
from sievehouse.llm.common.journal import CheckpointJournal
from sievehouse.llm.common.tables import store, write_table
from sievehouse.llm.dedup.simhash import drop_near_duplicates
from sievehouse.llm.queries import read_corpus_table
from sievehouse.llm.screening.decontamination import drop_contaminated
from sievehouse.llm.screening.language import filter_by_language
from sievehouse.llm.screening.language_model import fit_language_model
from sievehouse.llm.screening.personal_data import redact_personal_data
from sievehouse.llm.tokens.packing import assemble_sequences, pack_pieces
from sievehouse.llm.tokens.pieces import tokenize_documents


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the languages in the corpus's ``lang`` column.

    Texts that are null, empty or contain no words are dropped. A document's own ``lang`` or ``source`` may be null.
    A language absent from the labels is usually classified as the closest known one, unless its script differs.
    """
    return filter_by_language(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document in each SimHash near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped, and null texts stay null."""
    return redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk's token ``ids``, checksum, sequence ID and offset.

    A null or empty text is encoded as a single end token.
    """
    return pack_pieces(tokenize_documents(docs)).select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all ``STAGES`` on the ``documents`` table, materializing each result as Parquet."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, data_dir))
    return docs


def run_resumably(spark: SparkSession, data_dir: str, work_dir: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage in ``work_dir`` so a rerun resumes from the last checkpoint."""
    docs = read_corpus_table(spark, data_dir, "documents")
    journal = CheckpointJournal(spark, work_dir, source=data_dir)
    for name, stage in STAGES:
        docs = journal.step(name, partial(stage, spark, docs, data_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and write it as packed training sequences."
    )
    parser.add_argument(
        "--data-dir",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="new Parquet folder with one row per sequence"
    )
    parser.add_argument(
        "--work-dir",
        help="folder that keeps each stage's result, so that a failed run can go on",
    )
    args = parser.parse_args(argv)
    spark = start_job("corpus-pipeline", args.output)
    packed = (
        run_resumably(spark, args.data_dir, args.work_dir)
        if args.work_dir
        else run(spark, args.data_dir)
    )
    write_table(assemble_sequences(packed), args.output)


if __name__ == "__main__":
    main()
