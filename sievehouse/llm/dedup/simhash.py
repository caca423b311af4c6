"""Detect near-duplicate documents with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sievehouse.llm.common.tables import encode_documents, deduplicate_by_id, store
from sievehouse.llm.dedup.hamming_trie import (
    MAX_SUBTRIE_LEAVES,
    find_pairs_within_distance,
)
from sievehouse.operators.components import connected_components
from sievehouse.operators.joins import Lookup, with_group_aggregates

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit fingerprint, setting each bit that is set in over half of its shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. Repeated shingles count each time. A text
    with fewer than ``shingle_words`` words is a single shingle. A text that is null or has no words hashes to zero.
    """

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(text.as_py() or b"", shingle_words)
                for text in texts
            ],
            pa.int64(),
        )

    return fingerprints(text.cast("binary"))


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_subtrie_leaves: int = MAX_SUBTRIE_LEAVES,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns ``doc_id``, ``fingerprint`` and ``component_id``, the smallest ``doc_id`` in the component, which may be
    the document's own.

    Two documents are linked if their fingerprints differ in at most ``max_distance`` bits. Every link is found.
    Fingerprints are deduplicated before the search, so any number of copies costs no more than one document.

    Null and empty texts have fingerprint zero and are linked like any other; long texts are not truncated. Rows with
    a null ``doc_id`` are dropped, rows that share one are deduplicated by keeping the greatest text, and other columns
    are ignored. Empty input produces an empty result.
    """
    fingerprint = simhash(F.col("text"), shingle_words).alias("fingerprint")
    fingerprinted = store(encode_documents(documents).select("doc_id", fingerprint))
    distinct = store(
        fingerprinted.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("n_docs")
        )
    )
    components = connected_components(
        find_pairs_within_distance(distinct, max_distance, max_subtrie_leaves)
    )

    labelled = distinct.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    duplicates = labelled.filter("n_docs > 1 OR component IS NOT NULL")
    duplicates = store(
        duplicates.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    component_ids = with_group_aggregates(
        duplicates,
        ["component"],
        ["fingerprint"],
        F.min("first_id").alias("component_id"),
    )
    component_lookup = Lookup(
        component_ids.select("fingerprint", "component_id", "n_docs"),
        ["fingerprint"],
        weight="n_docs",
    )
    grouped = component_lookup.join_to(fingerprinted, ["doc_id"], "left")
    return grouped.select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each group from :func:`group_near_duplicates`, with all its columns."""
    groups = group_near_duplicates(documents, shingle_words, max_distance)
    duplicate_ids = store(groups.filter("doc_id != component_id").select("doc_id"))
    unique_docs = deduplicate_by_id(documents)
    return unique_docs.join(
        duplicate_ids, unique_docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])
