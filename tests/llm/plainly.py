"""In-memory Python reference implementations of logic shared by several operators."""

import re
from collections.abc import Hashable, Iterable
from string import ascii_lowercase, ascii_uppercase

import xxhash

ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(ASCII_LOWERCASE_TABLE if lower else {}),
    )


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"(?:[^\W_]|[\u0300-\u036f])+", (text or "").lower())


def make_ngrams(tokens: list, length: int) -> list[tuple]:
    return [
        tuple(tokens[start : start + length])
        for start in range(len(tokens) - length + 1)
    ]


def xxh64(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode(), 42)


def simhash(features: Iterable[str]) -> int:
    hashes = [xxh64(feature) for feature in features]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def groups(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components of the graph."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def id_sort_key(doc_id: int | None, text: str | None) -> tuple:
    """Return a key that sorts by id, nulls last, breaking ties by the signed text hash."""
    return doc_id is None, doc_id or 0, (xxh64(text or "") + 2**63) % 2**64
