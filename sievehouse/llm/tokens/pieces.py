"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

import re
import struct
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sievehouse.llm.common.tables import deduplicate_by_id, text_or_empty
from sievehouse.llm.common.tasks import (
    CHUNK_BYTES,
    WordCache,
    cache_per_worker,
    iter_text_chunks,
)
from sievehouse.llm.tokens.definitions import read_tokenizer_json

SEQUENCE_TOKENS = 4096
BYTES_PER_ID = 4

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_STEM_CACHE_SIZE = 300_000
# Latin-1 letters. Words made of these need no normalization or pre-tokenization beyond a fixed character mapping.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PLAIN_WORD = re.compile(f"[{_LETTERS}]+")
_PUNCTUATED_PLAIN_WORD = f"^([{_LETTERS}]+)([!#$%&*,.:;?]*)$"
_TOKENIZER_PROBE_TEXT = (
    " It's  two Words,\tthen\nmore... L'ÉTÉ, (3.14) Été. unbelievable?!\r\n"
)


def tokenize_documents(
    documents: DataFrame,
    tokenizer: str = "word_bpe_49k.json",
    eos_token_id: int = 1,
    max_tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each document in full, append ``eos_token_id``, and split only those exceeding ``max_tokens``.

    Returns one row per piece: ``doc_id``, ``piece`` (its index), ``start`` (its token offset in the document),
    ``length`` and ``ids`` (little-endian 32-bit integers). Null or empty text produces only ``eos_token_id``.
    Rows with a null ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``, keeping the
    lexicographically greatest text. Other columns are ignored. Empty input produces no pieces.
    """
    get_encoder = cache_per_worker(
        documents.sparkSession, _Encoder, read_tokenizer_json(tokenizer)
    )
    eos_bytes = _serialize_ids([eos_token_id])
    max_piece_bytes = max_tokens * BYTES_PER_ID

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, 2 * CHUNK_BYTES):
            pieces = []
            for doc_id, ids in zip(
                chunk["doc_id"].to_pylist(), get_encoder().encode(chunk["text"])
            ):
                ids += eos_bytes
                for piece_index, byte_offset in enumerate(
                    range(0, len(ids), max_piece_bytes)
                ):
                    piece = ids[byte_offset : byte_offset + max_piece_bytes]
                    pieces.append(
                        (
                            doc_id,
                            piece_index,
                            piece_index * max_tokens,
                            len(piece) // BYTES_PER_ID,
                            piece,
                        )
                    )
            yield pa.record_batch(list(zip(*pieces)), schema=_PIECE_SCHEMA)

    deduplicated = deduplicate_by_id(documents.select("doc_id", "text"))
    texts = deduplicated.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _serialize_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _Encoder:
    """Encodes text as token ids, caching per word if the tokenizer marks word ends and ignores case and whitespace."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._by_stem = WordCache(self._encode_stem, _STEM_CACHE_SIZE)
        self._goes_by_word = False
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if (
            normalizer
            and pre_tokenizer
            and getattr(self._model, "end_of_word_suffix", None)
        ):
            letters = filter(_PLAIN_WORD.match, map(chr, range(256)))
            char_map = {
                letter: pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(letter)
                )[0][0]
                for letter in letters
            }
            self._spelling = str.maketrans(char_map)
            self._goes_by_word = self._encode_by_word(
                pa.array([_TOKENIZER_PROBE_TEXT])
            ) == [self._encode(_TOKENIZER_PROBE_TEXT)]

    def encode(self, texts: pa.Array) -> list[bytes]:
        return (
            self._encode_by_word(texts)
            if self._goes_by_word
            else list(map(self._encode, texts.to_pylist()))
        )

    def _encode(self, text: str) -> bytes:
        return _serialize_ids(
            self._tokenizer.encode(text, add_special_tokens=False).ids
        )

    def _encode_by_word(self, texts: pa.Array) -> list[bytes]:
        return _joined_by_word(texts, self._encode_words).to_pylist()

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, lowercasing Latin-1 words and splitting off trailing punctuation to reduce stem cardinality."""
        normalized = pc.ascii_lower(
            pc.replace_substring_regex(words, _PUNCTUATED_PLAIN_WORD, r"\1 \2")
        )
        is_plain = pc.match_substring_regex(words, _PUNCTUATED_PLAIN_WORD)
        return _joined_by_word(
            pc.if_else(is_plain, normalized, words), self._encode_stems
        )

    def _encode_stems(self, stems: pa.Array) -> pa.Array:
        return pa.array(
            map(self._by_stem.__getitem__, stems.to_numpy(zero_copy_only=False)),
            pa.binary(),
        )

    def _encode_stem(self, stem: str) -> bytes:
        if _PLAIN_WORD.fullmatch(stem):
            return _serialize_ids(
                [
                    token.id
                    for token in self._model.tokenize(stem.translate(self._spelling))
                ]
            )
        return self._encode(stem)


def _joined_by_word(
    texts: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Split texts on whitespace, ``encode`` each distinct word once, and concatenate the results per text."""
    words = pc.ascii_split_whitespace(texts)
    dict_array = words.flatten().dictionary_encode()
    return pc.binary_join(
        pa.ListArray.from_arrays(
            words.offsets, encode(dict_array.dictionary).take(dict_array.indices)
        ),
        b"",
    )
