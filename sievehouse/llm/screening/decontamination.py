"""Detect benchmark contamination with MinHash sketches sized per item, using only DataFrame functions.

MinHash works on sets of similar size: a short item barely affects the signature of a long document, or of any block
if the item is spread across blocks. Only the items are therefore sketched, each by its lowest-ranked shingles in a
global order (bottom-k MinHash), and every document shingle is looked up. A sketch has more shingles than a matching
document is allowed to miss, so there are no false negatives. Candidates are then verified exactly.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sievehouse.llm.common.expressions import let
from sievehouse.llm.common.tables import deduplicate_by_id, store, text_or_empty
from sievehouse.operators.joins import Lookup, with_group_aggregates

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def find_contaminated_pairs(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Find (document, item) pairs where containment of the item's distinct shingles is at least ``threshold``.

    Returns ``doc_id``, ``item_id``, ``n_item_shingles``, ``n_shared`` and their ratio ``containment``. Words are
    case-insensitive runs of letters and digits. All qualifying pairs are found, regardless of the position or order
    of the shingles in the document or how often they repeat in the item.

    Null texts and texts shorter than a shingle never match; long texts are searched in full. Documents with a null
    ``doc_id`` are dropped, and duplicate IDs are resolved by taking the maximum text. Items are deduplicated,
    ``item_id`` may be null, and other columns are ignored. The result is empty if either input is empty.
    """
    texts = deduplicate_by_id(documents.select("doc_id", "text"))
    shingles = F.array_distinct(
        _map_shingles(shingle_words, lambda *words: F.concat_ws(" ", *words))
    )
    items = (
        benchmark.select("item_id", "text")
        .distinct()
        .withColumn("item_shingles", shingles)
    )
    items = store(items.withColumn("n_item_shingles", F.size("item_shingles"))).filter(
        "n_item_shingles > 0"
    )

    candidates = store(_find_candidate_pairs(texts, items, shingle_words, threshold))
    overlap_counts = store(_count_shared_shingles(candidates, texts, items, shingles))
    containment = F.col("n_shared") / F.col("n_item_shingles")
    return overlap_counts.withColumn("containment", containment).filter(
        containment >= threshold
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Drop documents flagged by :func:`find_contaminated_pairs`, preserving all columns."""
    flagged_ids = store(
        find_contaminated_pairs(documents, benchmark, shingle_words, threshold)
        .select("doc_id")
        .distinct()
    )
    deduplicated = deduplicate_by_id(documents)
    return deduplicated.join(
        flagged_ids, deduplicated["doc_id"] == flagged_ids["doc_id"], "left_anti"
    )


def _build_item_sketches(
    items: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return each shingle ``hash`` in an ``item_key``'s sketch, with the ``min_hits`` a candidate document needs.

    The sketch size is twice the number of allowed misses plus one, so a chance hit does not produce a candidate.
    Shingles shared by many items, such as those from a question template, are ranked last.
    """
    words = F.split("shingle", " ")
    size = F.col("n_item_shingles")
    item_shingles = items.select(
        _item_key(), size, F.explode("item_shingles").alias("shingle")
    ).distinct()
    hashed = store(
        item_shingles.withColumn(
            "hash", F.xxhash64(*(words[i] for i in range(shingle_words)))
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("item_key").orderBy("group_size", "hash", "shingle")
    )
    ranked = with_group_aggregates(hashed, ["hash"], ["item_key"]).withColumn(
        "place", rank
    )

    max_misses = F.greatest(
        size - F.greatest(F.ceil(threshold * size - 1e-9), F.lit(1)), F.lit(0)
    )
    sketch_size = F.least(2 * max_misses + 1, size)
    return ranked.filter(F.col("place") <= sketch_size).select(
        "hash", "item_key", (sketch_size - max_misses).alias("min_hits")
    )


def _find_candidate_pairs(
    texts: DataFrame, items: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    def hash_shingles(df: DataFrame) -> DataFrame:
        return df.select(
            "doc_id",
            F.explode(F.array_distinct(_map_shingles(shingle_words, F.xxhash64))).alias(
                "hash"
            ),
        )

    index = Lookup(_build_item_sketches(items, shingle_words, threshold), ["hash"])
    hits = index.join_to(
        hash_shingles(texts),
        ["doc_id"],
        sample=lambda fraction: hash_shingles(texts.sample(fraction, seed=0)),
    )
    return (
        hits.groupBy("doc_id", "item_key", "min_hits")
        .count()
        .filter("count >= min_hits")
        .select("doc_id", "item_key")
    )


def _count_shared_shingles(
    candidates: DataFrame, texts: DataFrame, items: DataFrame, shingles: Column
) -> DataFrame:
    """Count exact shingle matches per pair. Each document is read once, even if it contains the entire benchmark."""
    item_shingles = items.select(
        _item_key(),
        "item_id",
        "n_item_shingles",
        F.explode("item_shingles").alias("shingle"),
    )
    pair_shingles = Lookup(item_shingles, ["item_key"]).join_to(candidates, ["doc_id"])
    doc_shingles = texts.join(candidates, "doc_id", "left_semi").select(
        "doc_id", F.explode(shingles).alias("shingle")
    )
    matched = Lookup(item_shingles.select("shingle").distinct(), ["shingle"]).join_to(
        doc_shingles, ["doc_id"], "left_semi"
    )
    shared = pair_shingles.join(
        matched.hint("merge"), ["doc_id", "shingle"], "left_semi"
    )
    pairs = shared.groupBy("doc_id", "item_key", "item_id", "n_item_shingles")
    return pairs.agg(F.count("*").cast("int").alias("n_shared")).drop("item_key")


def _item_key() -> Column:
    return F.xxhash64("text").alias("item_key")


def _map_shingles(size: int, function: Callable[..., Column]) -> Column:
    """Apply ``function`` to the words of each shingle in the ``text`` column, preserving order."""

    def apply(words: Column) -> Column:
        first_words = F.slice(
            words, 1, F.greatest(F.size(words) - (size - 1), F.lit(0))
        )
        return F.transform(
            first_words,
            lambda word, i: function(
                word, *(words[i + offset] for offset in range(1, size))
            ),
        )

    return let(
        F.regexp_extract_all(F.lower(text_or_empty()), F.lit(_WORD_PATTERN), 0), apply
    )
