"""Helpers for Python workers: size-bounded input chunking and caching of expensive objects."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

CHUNK_BYTES = 2 * 1024 * 1024

_MAX_CACHED_WORD_LENGTH = 24


def iter_text_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split non-null ``texts`` into consecutive slices, each under ``max_bytes`` excluding its last text."""
    sizes = pc.binary_length(texts).to_numpy()
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // max_bytes
    bounds = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(texts)]
    return map(slice, bounds, bounds[1:])


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into chunks with about ``max_bytes`` in the ``text`` column."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in iter_text_slices(batch["text"], max_bytes)
        )


def iter_rows(table: pa.RecordBatch | pa.Table, *col_names: str) -> Iterator[tuple]:
    """Iterate over the given columns as row tuples."""
    return zip(*(table[name].to_pylist() for name in col_names))


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``arange(length)`` for each of ``lengths``."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[Any], T], definition: Any
) -> Callable[[], T]:
    """Return a getter for use in tasks that lazily builds ``factory(definition)`` once per Python worker.

    ``definition`` is broadcast, so its size must not depend on the corpus.
    """
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["definition"])
        return cache["built"]

    return get_or_create


class WordCache(dict):
    """Memoizes a function for up to ``capacity`` words. Unusually long words are not cached.

    When full, it evicts the newest quarter of its entries, because frequent words tend to appear first in text.
    """

    def __init__(self, function: Callable[[str], Any], capacity: int = 1_000_000):
        super().__init__()
        self._function = function
        self._capacity = capacity

    def __missing__(self, word: str):
        result = self._function(word)
        if len(self) >= self._capacity:
            for _ in range(1 + self._capacity // 4):
                self.popitem()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = result
        return result
