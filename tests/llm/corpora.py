"""Small synthetic test corpora, including deliberate edge cases."""

import random
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "no\u00a0break\u2003spaces\x1cstay\x85inside words",
    "İstanbul \u212aelvin STRAẞE e\u0301te\u0301 \U0001f600\U0001f600 中文 \x00 \ufeff",
    "a " * 400,
    "ab" * 700,
]

# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "a b band component_id count fingerprint host ids item_id key keys length licenses n_tokens n_words node offset "
    "piece rank route row sequence_id shard spans start starts"
).split()


def generate_text(rng: random.Random, n_words: int, vocabulary: int = 3000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary):x}" for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return ``text`` after ``n_edits`` random word substitutions, insertions or deletions."""
    words = text.split(" ")
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice([["other"], [words[i], "more"], []])
    return " ".join(words)


def generate_texts_with_duplicates(seed: int = 0) -> list[str | None]:
    """Generate texts with exact and near duplicates.

    A third of the texts share a passage. Also includes one very long text and two copies of each edge case.
    """
    rng = random.Random(seed)
    originals = [generate_text(rng, rng.randrange(5, 400)) for _ in range(60)]
    passage = generate_text(rng, 40)
    texts = [
        *originals,
        *rng.choices(originals[:5], k=25),
        *(
            apply_random_edits(rng, rng.choice(originals[:8]), rng.randrange(1, 4))
            for _ in range(60)
        ),
        *(
            f"{generate_text(rng, rng.randrange(30))}\n{passage}\n{generate_text(rng, rng.randrange(30))}"
            for _ in range(80)
        ),
        *(generate_text(rng, 150, vocabulary=2) for _ in range(10)),
        f"{originals[9]} {originals[9]}",
        f"{generate_text(rng, 70_000)} {passage}",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    return texts


def assign_doc_ids(texts: Iterable[str | None]) -> dict[int, str | None]:
    """Key the texts by increasing ids that start negative and require 64 bits."""
    return {(i - 3) * 10**10: text for i, text in enumerate(texts)}


def documents(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    return create_df(
        spark, reversed(texts.items()), "doc_id long, text string"
    ).repartition(3, F.length("text"))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("bystander") for name in CONFLICTING_COLUMN_NAMES}
    )


def make_dirty_corpus(df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Add a duplicate and a null-id copy of every row, plus columns with conflicting names."""
    return with_conflicting_columns(
        df.union(df).union(df.withColumn(id_column, F.lit(None).cast("long")))
    )


def fetch_sql_rows(query: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).fetchall()


def read_document_texts(data_dir: str) -> dict[int, str | None]:
    return dict(
        fetch_sql_rows("SELECT doc_id, text FROM documents ORDER BY doc_id", data_dir)
    )
