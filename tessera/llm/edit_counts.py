"""Token counts that follow edits without encoding whole texts again.

A text is cut into leaves where every pre-tokenizer cuts too: before a blank that
follows a word. Two binary trees per document hold the characters and the tokens below
each node; they are stored as arrays in heap order (node k has the children 2k and
2k + 1, the root is node 1). An edit is found by the character sums. Only the leaves
that it touches are encoded again, with their neighbours if the edit joins words with
them, and the sums above them are updated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.encode import encoder, in_chunks, vocabulary_path

# Characters in a leaf, at least; a leaf that edits have made this many times longer is cut anew.
LEAF = 1000
OVERGROWN = 8

_BLANKS = " \n"
_TREES = [("char_tree", pa.list_(pa.int64())), ("token_tree", pa.list_(pa.int64()))]
_TREE_SCHEMA = "char_tree array<bigint>, token_tree array<bigint>"


def _leaves(text: str, size: int = LEAF) -> list[str]:
    """``text`` in pieces of ``size`` characters and more, each but the first beginning with a blank after a word."""
    out, start = [], 0
    while len(text) - start > size:
        cut = start + size
        while cut < len(text) and (text[cut] not in _BLANKS or text[cut - 1].isspace()):
            cut += 1
        out.append(text[start:cut])
        start = cut
    return [*out, text[start:]] if start < len(text) or not out else out


def _tree(leaves: list[int]) -> np.ndarray:
    """Sums over ``leaves`` in heap order."""
    width = 1 << (len(leaves) - 1).bit_length()
    tree = np.zeros(2 * width, np.int64)
    tree[width : width + len(leaves)] = leaves
    for node in range(width - 1, 0, -1):
        tree[node] = tree[2 * node] + tree[2 * node + 1]
    return tree


def _set(tree: np.ndarray, leaf: int, value: int) -> None:
    node = len(tree) // 2 + leaf
    change = value - tree[node]
    while node:
        tree[node] += change
        node //= 2


def _leaf_at(tree: np.ndarray, place: int) -> tuple[int, int]:
    """The leaf that holds character ``place`` (the last one with characters for the end) and where it starts."""
    node, start, place = 1, 0, max(0, min(place, int(tree[1]) - 1))
    while node < len(tree) // 2:
        node *= 2
        if place >= start + tree[node]:
            start += int(tree[node])
            node += 1
    return node - len(tree) // 2, start


def _counts(vocabulary: str, texts: list[str]) -> list[int]:
    out: list[int] = []
    for _, chunk in in_chunks(texts):
        out += np.diff(encoder(vocabulary).encode(chunk)[1], prepend=0).tolist()
    return out


def _rows_with(docs: DataFrame, columns: list[str], change: Callable[[pa.RecordBatch], dict[str, pa.Array]], added: str) -> DataFrame:
    """``docs`` with ``columns`` replaced by what ``change`` makes of each batch."""
    kept = [f for f in docs.schema if f.name not in columns]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = change(batch)
            names = [f.name for f in kept]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), *new.values()], [*names, *new])

    return docs.mapInArrow(run, schema)


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``docs`` with ``char_tree`` and ``token_tree`` for their ``text``; node 1 of the latter is the token count.

    Null and empty texts have trees of zeros. Columns of these names are replaced; all others stay.
    """
    vocabulary = vocabulary or vocabulary_path("byte_bpe_50k.json")

    def count(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        leaves = [_leaves(t or "") for t in batch.column("text").to_pylist()]
        tokens, out, at = _counts(vocabulary, [x for own in leaves for x in own]), [], 0
        for own in leaves:
            out.append((_tree([len(x) for x in own]), _tree(tokens[at : at + len(own)])))
            at += len(own)
        return {name: pa.array([pair[i] for pair in out], kind) for i, (name, kind) in enumerate(_TREES)}

    return _rows_with(docs.drop("char_tree", "token_tree"), [], count, _TREE_SCHEMA)


def _edited(text: str, edits: list[dict], chars: np.ndarray, tokens: np.ndarray, vocabulary: str) -> tuple[str, np.ndarray, np.ndarray, int]:
    """The text and trees after ``edits`` (last first, so that places stay valid), and the characters encoded again."""
    encoded = 0
    for edit in sorted(edits, key=lambda e: (e["start"], e["end"]), reverse=True):
        low, start = _leaf_at(chars, edit["start"])
        high, last = _leaf_at(chars, max(edit["start"], edit["end"] - 1))
        width = len(chars) // 2
        end = last + int(chars[width + high])
        new = edit["text"] or ""
        grown = len(new) - (edit["end"] - edit["start"])
        text = text[: edit["start"]] + new + text[edit["end"] :]
        end += grown
        # A border holds only between a word and a blank; otherwise the neighbour is encoded too.
        while low > 0 and start > 0 and (start >= len(text) or text[start] not in _BLANKS or text[start - 1].isspace()):
            low -= 1
            start -= int(chars[width + low])
        while high < width - 1 and end < len(text) and (end == 0 or text[end] not in _BLANKS or text[end - 1].isspace()):
            high += 1
            end += int(chars[width + high])
        region = text[start:end]
        encoded += len(region)
        if len(region) > OVERGROWN * LEAF and len(region) > 2 * chars[width + low : width + high + 1].max():
            leaves = _leaves(region)
            lengths = [*chars[width : width + low].tolist(), *map(len, leaves), *chars[width + high + 1 :].tolist()]
            counts = [*tokens[width : width + low].tolist(), *_counts(vocabulary, leaves), *tokens[width + high + 1 :].tolist()]
            chars, tokens = _tree(lengths), _tree(counts)
            continue
        _set(chars, low, len(region))
        _set(tokens, low, _counts(vocabulary, [region])[0] if region else 0)
        for leaf in range(low + 1, high + 1):
            _set(chars, leaf, 0)
            _set(tokens, leaf, 0)
    return text, chars, tokens, encoded


def apply_edits(counted: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Apply the column ``edits`` to ``text`` and update the trees of ``count_tokens``; adds ``encoded_chars``.

    An edit ``(start, end, text)`` replaces the characters from ``start`` to ``end`` (excluded) of the text as
    it was before all edits of the row; edits must not overlap. A null array changes nothing, a null text of an
    edit deletes, and a null ``text`` counts as empty once it is edited. ``edits`` is dropped.
    """
    vocabulary = vocabulary or vocabulary_path("byte_bpe_50k.json")

    def change(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        rows = []
        for text, edits, chars, tokens in zip(*(batch.column(c).to_pylist() for c in ("text", "edits", "char_tree", "token_tree"))):
            if edits:
                rows.append(_edited(text or "", edits, np.array(chars), np.array(tokens), vocabulary))
            else:
                rows.append((text, chars, tokens, 0))
        kinds = [("text", batch.schema.field("text").type), *_TREES, ("encoded_chars", pa.int64())]
        return {name: pa.array([r[i] for r in rows], kind) for i, (name, kind) in enumerate(kinds)}

    changed = ["text", "edits", "char_tree", "token_tree", "encoded_chars"]
    return _rows_with(counted, changed, change, f"text string, {_TREE_SCHEMA}, encoded_chars bigint")


def token_count(tree: str = "token_tree") -> Column:
    """The number of tokens in a tree column."""
    return F.element_at(tree, 2)
