"""CLI for the corpus operators. Each command reads a Parquet table and writes a new one."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sievehouse.llm.common.tables import write_table
from sievehouse.llm.dedup.embeddings import MIN_COSINE, find_near_duplicate_vectors
from sievehouse.llm.dedup.simhash import MAX_DISTANCE, drop_near_duplicates
from sievehouse.llm.dedup.suffix_array import WINDOW_BYTES, remove_repeated_bytes
from sievehouse.llm.dedup.word_windows import WINDOW_WORDS, remove_repeated_windows
from sievehouse.llm.screening.decontamination import MIN_CONTAINMENT, drop_contaminated
from sievehouse.llm.screening.language import MIN_CONFIDENCE, filter_by_language
from sievehouse.llm.screening.language_model import fit_language_model
from sievehouse.llm.screening.licenses import scan_licenses
from sievehouse.llm.screening.personal_data import redact_personal_data
from sievehouse.llm.tokens.counts import with_token_counts
from sievehouse.llm.tokens.packing import assemble_sequences, pack_pieces
from sievehouse.llm.tokens.pieces import SEQUENCE_TOKENS, tokenize_documents
from sievehouse.runtime.filesystem import exists
from sievehouse.runtime.session import build_session

_log = logging.getLogger(__name__)


def drop_copies(rows: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Keep the first document of each group with close SimHashes."""
    return drop_near_duplicates(rows, max_distance=args.max_distance)


def cut_repeated_words(rows: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Remove the windows of words that an earlier document has."""
    return remove_repeated_windows(rows, args.window_words)


def cut_repeated_bytes(rows: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Remove the long byte strings that start earlier anywhere in the corpus."""
    return remove_repeated_bytes(rows, args.window_bytes)


def group_vectors(rows: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Group embeddings by cosine, and mark the one to keep of each group."""
    groups = find_near_duplicate_vectors(rows, args.min_cosine)
    recall = groups.audited_recall
    _log.info(
        "The audited recall is %s.", "unproven" if recall is None else f"{recall:.4f}"
    )
    return groups.rows


def keep_languages(rows: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Keep the documents that are clearly in a known language, or in one of those given."""
    labelled_df = (
        rows.sparkSession.read.parquet(args.labelled) if args.labelled else rows
    )
    model = fit_language_model(labelled_df, strictness=args.strictness)
    if unknown_languages := sorted(set(args.languages or []) - set(model.languages)):
        raise ValueError(f"No labelled text is in {', '.join(unknown_languages)}.")
    return filter_by_language(rows, model, args.languages, args.min_confidence)


def decontaminate(rows: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_contaminated(
        rows,
        rows.sparkSession.read.parquet(args.benchmark),
        threshold=args.min_containment,
    )


def redact(rows: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Replace personal data and secrets with markers."""
    return redact_personal_data(rows)


def find_licenses(rows: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Add what each document states about its licence."""
    return scan_licenses(rows)


def count_tokens(rows: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Add each document's number of byte-level BPE tokens."""
    return with_token_counts(rows, args.tokenizer)


def pack(rows: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Encode the documents and pack them into few training sequences."""
    pieces_df = tokenize_documents(
        rows, args.tokenizer, args.end_id, args.sequence_tokens
    )
    return assemble_sequences(pack_pieces(pieces_df, args.sequence_tokens))


_OPTIONS = {
    "--input": dict(
        required=True,
        help="Parquet table of doc_id and text, or of vec_id and embedding",
    ),
    "--output": dict(required=True, help="a Parquet folder that doesn't exist yet"),
    "--max-distance": dict(
        type=int, default=MAX_DISTANCE, help="differing bits; default: %(default)s"
    ),
    "--window-words": dict(type=int, default=WINDOW_WORDS, help="default: %(default)s"),
    "--window-bytes": dict(type=int, default=WINDOW_BYTES, help="default: %(default)s"),
    "--min-cosine": dict(type=float, default=MIN_COSINE, help="default: %(default)s"),
    "--labelled": dict(
        help="Parquet table of lang and text to learn from; by default the input"
    ),
    "--languages": dict(
        nargs="+", metavar="LANG", help="by default all that are learnt"
    ),
    "--strictness": dict(
        type=float,
        default=0.0,
        help="from 0 to 1; about 0.5 if some languages have no labels",
    ),
    "--min-confidence": dict(
        type=float, default=MIN_CONFIDENCE, help="default: %(default)s"
    ),
    "--benchmark": dict(required=True, help="Parquet table of item_id and text"),
    "--min-containment": dict(
        type=float,
        default=MIN_CONTAINMENT,
        help="of an item's shingles; default: %(default)s",
    ),
    "--tokenizer": dict(
        required=True,
        help="a tokenizer's JSON file, by path or by name in TOKENIZER_DIR",
    ),
    "--end-id": dict(
        type=int, required=True, help="the token id that ends each document"
    ),
    "--sequence-tokens": dict(
        type=int, default=SEQUENCE_TOKENS, help="default: %(default)s"
    ),
}
_COMMANDS = {
    drop_copies: ("--max-distance",),
    cut_repeated_words: ("--window-words",),
    cut_repeated_bytes: ("--window-bytes",),
    group_vectors: ("--min-cosine",),
    keep_languages: ("--labelled", "--languages", "--strictness", "--min-confidence"),
    decontaminate: ("--benchmark", "--min-containment"),
    redact: (),
    find_licenses: (),
    count_tokens: ("--tokenizer",),
    pack: ("--tokenizer", "--end-id", "--sequence-tokens"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m sievehouse.llm", description="Corpus operators on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for handler, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for option in ("--input", "--output", *options):
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def start_job(app_name: str, output_path: str) -> SparkSession:
    """Configure logging and return a SparkSession, failing fast if ``output_path`` already exists."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("sievehouse").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(app_name)
    if exists(spark, output_path):
        raise FileExistsError(f"{output_path} exists already.")
    return spark


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = start_job(f"corpus-{args.command}", args.output)
    write_table(args.run(spark.read.parquet(args.input), args), args.output)
