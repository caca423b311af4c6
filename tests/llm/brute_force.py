"""Brute-force reference implementations of the operators, written directly from their definitions."""

import re
import string
from collections.abc import Iterable
from itertools import groupby

import numpy as np
from xxhash import xxh64_intdigest

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parents = {node: node for node in ids}

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}


def simhash(text: str | None) -> int:
    words = split_words((text or "").translate(_ASCII_LOWER))
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    bits = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    return int(
        "0"
        + "".join(str(int(2 * column.count("1") > len(bits))) for column in zip(*bits)),
        2,
    )


def cluster_by_simhash(texts: dict[int, str | None]) -> list[tuple[int, int, int]]:
    signatures = {doc_id: simhash(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a in signatures
        for b in signatures
        if (signatures[a] ^ signatures[b]).bit_count() <= 2
    ]
    return [
        (doc_id, signatures[doc_id], component_id)
        for doc_id, component_id in find_connected_components(signatures, edges).items()
    ]


def remove_duplicate_windows(
    texts: dict[int, str | None], size: int
) -> list[tuple[int, str, int, int]]:
    seen, rows = set(), []
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        windows = [" ".join(words[i : i + size]) for i in range(len(words) - size + 1)]
        removed_indices = {
            i + offset
            for i, window in enumerate(windows)
            if window in seen
            for offset in range(size)
        }
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        rows.append((doc_id, deduplicated_text, len(words), len(removed_indices)))
        seen.update(windows)
    return rows


def remove_duplicate_byte_spans(
    texts: dict[int, str | None], size: int
) -> list[tuple[int, int, list, bytes]]:
    seen, rows = set(), []
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - size + 1):
            if data[i : i + size] in seen:
                duplicate_mask[i : i + size] = b"\1" * size
            seen.add(data[i : i + size])
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        rows.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return rows


def cluster_vectors(
    vectors: dict[int, list | None], min_cosine: float
) -> list[tuple[int, int, int, bool]]:
    valid_ids = [
        key
        for key, vector in vectors.items()
        if vector and None not in vector and any(vector)
    ]
    valid_ids = sorted(
        (key for key in valid_ids if np.isfinite(vectors[key]).all()),
        key=lambda key: len(vectors[key]),
    )
    degrees, edges = dict.fromkeys(vectors, 0), []
    for _, same_dimension_ids in groupby(valid_ids, key=lambda key: len(vectors[key])):
        ids = list(same_dimension_ids)
        matrix = np.array([vectors[key] for key in ids], np.float32).astype(np.float64)
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
        adjacency = matrix @ matrix.T >= min_cosine
        degrees.update(zip(ids, (adjacency.sum(axis=1) - 1).tolist()))
        edges += [(ids[a], ids[b]) for a, b in np.argwhere(adjacency)]
    return [
        (key, degrees[key], component_id, key == component_id)
        for key, component_id in find_connected_components(vectors, edges).items()
    ]


def find_base_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> list[int]:
        return [int(char) for char in match if char.isdigit()]

    def is_valid_card_number(match: str) -> bool:
        luhn_digits = "".join(
            str(digit * (1 + i % 2))
            for i, digit in enumerate(reversed(extract_digits(match)))
        )
        return (
            12 <= len(extract_digits(match)) <= 19
            and sum(extract_digits(luhn_digits)) % 10 == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def tokenize_license_text(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWER)
    )


def find_benchmark_overlaps(
    texts: dict[int, str | None], items: dict[int, str | None], threshold: float
) -> list[tuple]:
    def extract_shingles(text: str | None) -> set[tuple[str, ...]]:
        words = re.findall(r"\w+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    shingles_by_item = {
        item_id: extract_shingles(text)
        for item_id, text in items.items()
        if extract_shingles(text)
    }
    return [
        (
            doc_id,
            item_id,
            len(item_shingles),
            len(item_shingles & doc_shingles),
            len(item_shingles & doc_shingles) / len(item_shingles),
        )
        for doc_id, doc_shingles in zip(texts, map(extract_shingles, texts.values()))
        for item_id, item_shingles in shingles_by_item.items()
        if len(item_shingles & doc_shingles) / len(item_shingles) >= threshold
    ]
