"""Find strings within edit distance 1, using blocking keys to avoid an all-pairs comparison.

A string of n characters has 2n + 1 edit positions (``place``), alternating between gaps and characters.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sievehouse.operators.joins import Lookup
from sievehouse.runtime.scratch import materialize

ROWS_PER_TILE = 256

_N_SEGMENTS = 3


def find_pairs_within_one_edit(
    df: DataFrame,
    id_column: str,
    text: Column,
    equal_in: Sequence[str],
    rows_per_tile: int = ROWS_PER_TILE,
) -> DataFrame:
    """Return all row pairs that match exactly on ``equal_in`` and are at most one edit apart on ``text``.

    The result has ``id_a`` < ``id_b`` and ``distance`` (0 or 1). An edit inserts, deletes or replaces one code
    point. IDs must be unique. Matching runs on distinct spellings. A spelling's rows are salted into buckets
    (``tile``) only when matches are expanded to row pairs, which spreads a very common spelling across tasks.
    """
    projected = df.select(
        F.col(id_column).alias("id"),
        F.struct(*equal_in).alias("scope"),
        text.alias("text"),
    )
    candidates = materialize(
        _find_match_candidates(materialize(projected.filter(F.col("text").isNotNull())))
    )
    spellings = materialize(
        candidates.groupBy("scope", "text", "first_place", "last_place")
        .agg(F.min("id").alias("spelling"), F.count("*").alias("n_rows"))
        .withColumn("n_tiles", F.ceil(F.col("n_rows") / rows_per_tile))
    )
    duplicates = spellings.filter("n_rows > 1")
    matches = _match_spellings_one_edit_apart(spellings).unionByName(
        duplicates.select(
            "spelling",
            F.col("spelling").alias("other"),
            "n_tiles",
            F.lit(0).alias("distance"),
        )
    )

    singletons = spellings.filter("n_rows = 1").selectExpr(
        "spelling", "0 AS tile", "spelling AS id"
    )
    lookup = Lookup(
        duplicates.select("scope", "text", "spelling", "n_rows", "n_tiles"),
        ["scope", "text"],
        weight="n_rows",
    )
    salt = F.pmod(F.xxhash64("id"), F.col("n_tiles"))
    members = materialize(
        singletons.union(
            lookup.join_to(candidates, ["id"]).select("spelling", salt, "id")
        )
    )
    probes = (
        Lookup(matches, ["spelling"])
        .join_to(members.drop("tile"), ["id"])
        .select(
            "id",
            "distance",
            "other",
            F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1)).alias("tile"),
        )
    )
    pairs = probes.hint("rebalance").join(
        members.toDF("other", "tile", "other_id"), ["other", "tile"]
    )
    return pairs.filter("distance = 1 OR id < other_id").select(
        F.least("id", "other_id").alias("id_a"),
        F.greatest("id", "other_id").alias("id_b"),
        "distance",
    )


def _find_match_candidates(df: DataFrame) -> DataFrame:
    """Return the rows that may have a match, with ``first_place`` and ``last_place`` bounding the edit position.

    If the shorter of two matching strings is split into segments, the strings are identical outside one segment.
    The resulting blocking keys are only counted, never self-joined, so a hot key such as a surname shared by
    millions of rows is harmless.
    """
    text = F.col("text")
    length = F.col("length")
    shorter_len = F.col("shorter")
    prefix_len, segment_end = (
        (shorter_len * (F.col("section") + offset) / _N_SEGMENTS).cast("int")
        for offset in (0, 1)
    )
    suffix_len = shorter_len - segment_end
    blocking_keys = (
        df.withColumn("length", F.length(text))
        .withColumn("shorter", F.explode(F.array(length, length - 1)))
        .withColumn("section", F.explode(F.lit(list(range(_N_SEGMENTS)))))
        .select(
            "id",
            F.xxhash64(
                "scope",
                shorter_len,
                prefix_len,
                F.left(text, prefix_len),
                F.right(text, suffix_len),
            ).alias("outside"),
            (2 * prefix_len).alias("first_place"),
            (2 * (length - suffix_len)).alias("last_place"),
        )
    )
    shared_keys = Lookup(
        blocking_keys.groupBy("outside").count().filter("count > 1"),
        ["outside"],
        weight="count",
    )
    return (
        shared_keys.join_to(blocking_keys, ["id"], "left_semi")
        .groupBy("id")
        .agg(
            F.min("first_place").alias("first_place"),
            F.max("last_place").alias("last_place"),
        )
        .join(df, "id")
    )


def _match_spellings_one_edit_apart(spellings: DataFrame) -> DataFrame:
    """Return pairs of spellings exactly one edit apart, with the ``n_tiles`` of the ``other`` spelling.

    Each candidate edit position yields a join key from the prefix before it and the suffix after it. Two
    spellings share a key only if they differ at that position alone, so every joined pair is a match. The
    final filter only guards against hash collisions.
    """
    text, position = F.col("text"), F.col("place")
    prefix = F.left(text, F.shiftright(position, 1))
    suffix = F.right(text, F.length(text) - F.shiftright(position + 1, 1))
    keys = spellings.withColumn(
        "place", F.explode(F.sequence("first_place", "last_place"))
    ).select(F.xxhash64("scope", prefix, suffix).alias("key"), "spelling")
    pairs = (
        keys.alias("a")
        .join(keys.alias("b").hint("merge"), "key")
        .filter("a.spelling < b.spelling")
    )
    others = spellings.select(
        F.col("spelling").alias("other"),
        F.struct("scope", "text").alias("its"),
        "n_tiles",
    )
    return (
        pairs.selectExpr("a.spelling", "b.spelling AS other")
        .distinct()
        .join(spellings.select("spelling", "scope", "text"), "spelling")
        .join(others, "other")
        .filter(
            (F.col("scope") == F.col("its.scope"))
            & (F.levenshtein(text, F.col("its.text")) == 1)
        )
        .select("spelling", "other", "n_tiles", F.lit(1).alias("distance"))
    )
