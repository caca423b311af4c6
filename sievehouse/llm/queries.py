"""Queries that run each corpus operator with production settings on a full table in a data directory.

Large outputs such as texts and token IDs are reported as digests, so that two runs can be compared row by row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sievehouse.llm.dedup.embeddings import find_near_duplicate_vectors
from sievehouse.llm.dedup.simhash import group_near_duplicates
from sievehouse.llm.dedup.suffix_array import remove_repeated_bytes
from sievehouse.llm.dedup.word_windows import remove_repeated_windows
from sievehouse.llm.screening.decontamination import find_contaminated_pairs
from sievehouse.llm.screening.language import (
    extract_document_features,
    identify_languages,
    extract_page_features,
)
from sievehouse.llm.screening.language_model import fit_language_model
from sievehouse.llm.screening.licenses import scan_licenses
from sievehouse.llm.screening.personal_data import with_personal_data_spans
from sievehouse.llm.tokens.counts import with_token_counts
from sievehouse.llm.tokens.packing import pack_pieces
from sievehouse.llm.tokens.pieces import tokenize_documents
from sievehouse.sources.tables import get_table_path

TOKEN_LIMIT = 1024

_BASE_PII_TYPES = ["email", "ip", "card", "phone"]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``pages``, ``embeddings`` or ``benchmark`` table."""
    return spark.read.parquet(get_table_path(data_dir, name))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the first document in its near-duplicate group."""
    groups = group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_word_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 13-word windows across documents and return removed word counts and digests of the remaining text."""
    cleaned = remove_repeated_windows(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return each document's removed byte count and a digest of the remainder."""
    return remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and token ID checksum."""
    pieces = tokenize_documents(read_corpus_table(spark, data_dir, "documents"))
    return pack_pieces(
        pieces.select(
            "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")
        )
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbor count at cosine similarity >= 0.9, its group, and whether it is retained."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    ).rows


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``TOKEN_LIMIT`` tokens."""
    return with_token_counts(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all PII spans per document, with counts and a digest of the email, IP, card and phone spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return with_personal_data_spans(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in _BASE_PII_TYPES
        ),
        F.sha2(format_spans(filter_spans(*_BASE_PII_TYPES)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's standard license phrase positions and labels, labels from all rules, and confidence."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    base_matches = F.filter("licenses.detections", lambda match: match.pinned)
    return scanned.select(
        "doc_id",
        "licenses.n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches.first_word).alias("first_word"),
        F.array_max(base_matches.first_word).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(base_matches.label)), ",").alias(
            "base_labels"
        ),
        F.array_join("licenses.labels", ",").alias("labels"),
        "licenses.score",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (document, benchmark item) pairs where the document has at least 80% of the item's five-word shingles."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contaminated_pairs(documents, benchmark)


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on document labels, then identify the language of each document (``doc_id``) and page (``page_id``)."""
    documents, pages = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "pages")
    )
    features = extract_document_features(documents).unionByName(
        extract_page_features(pages), allowMissingColumns=True
    )
    return identify_languages(
        features, fit_language_model(documents), ["doc_id", "page_id"]
    )
