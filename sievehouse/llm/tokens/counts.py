"""Byte-level BPE token counting without materializing the tokens."""

import json
import re
from heapq import heapify, heappop, heappush
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from sievehouse.llm.common.tables import text_or_empty
from sievehouse.llm.common.tasks import WordCache, cache_per_worker
from sievehouse.llm.tokens.definitions import read_tokenizer_json

# A new token always starts at the last space or line break before a word, and at punctuation after a letter.
_WORD_START = re.compile(r"(?=[ \n]\S|[!#$%&*,.:;?](?<=[A-Za-z].))")


def with_token_counts(
    documents: DataFrame, tokenizer: str = "byte_bpe_50k.json"
) -> DataFrame:
    """Add or replace ``n_tokens`` with the number of tokens ``tokenizer`` would produce for the full ``text``.

    No tokens are added, and no truncation or padding is applied. A special token in the text counts as one token.
    Null or empty text has zero tokens. Rows are counted independently, including duplicates, and other columns are
    preserved. Empty input returns an empty DataFrame. No shuffle is required.
    """
    get_counter = cache_per_worker(
        documents.sparkSession,
        _TokenCounter,
        _extract_merges_and_special_tokens(tokenizer),
    )

    @F.arrow_udf("long")
    def count_tokens(texts: pa.Array) -> pa.Array:
        count = get_counter().count
        return pa.array([count(text.as_py()) for text in texts], pa.int64())

    return documents.withColumn("n_tokens", count_tokens(text_or_empty()))


def count_after_merging(symbols: str, ranks: dict[tuple[str, str], int]) -> int:
    """Return the number of tokens left after applying BPE merges to ``symbols``.

    Symbols are stored in a doubly linked list, with adjacent pairs in a min-heap ordered by rank and position.
    Heap entries invalidated by earlier merges are skipped. Runs in O(n log n) time, even for long words.
    """
    n_symbols, n_merges = len(symbols), 0
    tokens = [*symbols, None]
    prev_idx = list(range(-1, n_symbols))
    next_idx = list(range(1, n_symbols + 1))
    heap = [
        (rank, left)
        for left, rank in enumerate(map(ranks.get, zip(symbols, symbols[1:])))
        if rank is not None
    ]
    heapify(heap)
    while heap:
        rank, left = heappop(heap)
        right = next_idx[left]
        if ranks.get((tokens[left], tokens[right])) != rank:
            continue
        merged = tokens[left] = tokens[left] + tokens[right]
        tokens[right] = None
        successor = next_idx[left] = next_idx[right]
        prev_idx[successor] = left
        n_merges += 1
        if (rank := ranks.get((tokens[prev_idx[left]], merged))) is not None:
            heappush(heap, (rank, prev_idx[left]))
        if (rank := ranks.get((merged, tokens[successor]))) is not None:
            heappush(heap, (rank, left))
    return n_symbols - n_merges


def _extract_merges_and_special_tokens(
    tokenizer: str,
) -> tuple[list[tuple[str, str]], list[str]]:
    definition = json.loads(read_tokenizer_json(tokenizer))
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    unsupported_options = [
        definition["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{tokenizer} is not a plain byte-level BPE tokenizer.")
    merges = [
        tuple(pair.split(" ") if isinstance(pair, str) else pair)
        for pair in model["merges"]
    ]
    return merges, [token["content"] for token in added_tokens]


class _TokenCounter:
    def __init__(self, definition: tuple[list[tuple[str, str]], list[str]]):
        merges, special_tokens = definition
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._special = re.compile(
            "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            or "(?!)"
        )
        self._splitter = ByteLevel(add_prefix_space=False)
        self._by_word = WordCache(self._count_word)

    def count(self, text: str) -> int:
        segments = self._special.split(text)
        words = chain.from_iterable(map(_WORD_START.split, segments))
        return len(segments) - 1 + sum(map(self._by_word.__getitem__, words))

    def _count_word(self, word: str) -> int:
        return sum(
            count_after_merging(symbols, self._ranks)
            for symbols, _ in self._splitter.pre_tokenize_str(word)
        )
