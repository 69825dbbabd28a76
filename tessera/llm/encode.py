"""Encoding whole texts with a ``tokenizers`` vocabulary file.

Natural text repeats its words, and both supported pre-tokenizers always cut
between a word and the white space after it. A text is therefore encoded as the
concatenation of its words' ids, and each distinct word is encoded only once per
worker. Texts with unusual white space, where that rule is not certain, are
encoded as a whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np

# Words remembered per worker, and characters turned into words at a time: both bound memory.
KNOWN_WORDS = 1_000_000
CHUNK_CHARS = 2_000_000

_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
# A run of letters up to the next ASCII character that is none, or what else stands before the next
# blank, each with the blanks and line ends before it.
_WORD = re.compile(rf"[ \n]*(?:[{_LETTERS}]++(?=[\0-@\[-`{{-\x7f]|\Z)|[^ \n]+)|[ \n]+")
_PLAIN = re.compile(rf" ?[{_LETTERS}]+")
_OTHER_BLANK = re.compile(r"[^\S \n]")


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(others)}


_BYTE_LETTERS = _byte_letters()


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _added(kept: np.ndarray, n: int, new: np.ndarray) -> np.ndarray:
    """``kept`` with ``new`` after its first ``n`` items; it grows by doubling, so that a few items at a time stay cheap."""
    if n + len(new) > len(kept):
        kept = np.concatenate([kept[:n], np.zeros(n + len(new), kept.dtype)])
    kept[n : n + len(new)] = new
    return kept


class Encoder:
    """Encodes lists of texts into one flat id array with text boundaries."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.drops_blanks = not self.tokenizer.encode(" ", add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        # Of the arrays, the first n_ids ids and an item for each word are in use.
        self.number: dict[str, int] = {}
        self.n_ids = 0
        self.ids = np.zeros(0, np.uint32)
        self.start = np.zeros(0, np.int64)
        self.length = np.zeros(0, np.int64)

    def _words(self, text: str) -> list[str]:
        return [text] if _OTHER_BLANK.search(text) else _WORD.findall(text)

    def _learn(self, words: list[str]) -> None:
        """Encode new words: plain ones by the model alone, others with all the library's preparation."""
        words.sort(key=lambda w: _PLAIN.fullmatch(w) is None)
        n_plain = sum(_PLAIN.fullmatch(w) is not None for w in words)
        plain, other = words[:n_plain], words[n_plain:]
        tokenize = self.tokenizer.model.tokenize
        if self.drops_blanks:
            plain = [w.lstrip(" ").lower() for w in plain]
        found = [[t.id for t in tokenize(w.encode().decode("latin-1").translate(_BYTE_LETTERS))] for w in plain]
        found += [e.ids for e in self.tokenizer.encode_batch_fast(other, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        n, total = len(self.number), int(lengths.sum())
        self.number.update(zip(words, range(n, n + len(words))))
        self.start = _added(self.start, n, self.n_ids + np.cumsum(lengths) - lengths)
        self.length = _added(self.length, n, lengths)
        self.ids = _added(self.ids, self.n_ids, np.fromiter(chain.from_iterable(found), np.uint32, total))
        self.n_ids += total

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in order, and the position where each text ends."""
        parts = [self._words(t) for t in texts]
        words = list(chain.from_iterable(parts))
        if len(self.number) > KNOWN_WORDS or self.n_ids > 16 * KNOWN_WORDS:
            self._forget()
        new = [w for w in set(words) if w not in self.number]
        if new:
            self._learn(new)
        which = np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))
        lengths = self.length[which]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.ids[np.repeat(self.start[which] - ends + lengths, lengths) + np.arange(total)]
        before = np.concatenate([[0], ends])
        return ids, before[np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a vocabulary file, kept between tasks."""
    return Encoder(path)


def in_chunks(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts of about CHUNK_CHARS characters with the index of their first text; null becomes empty."""
    first, chunk, size = 0, [], 0
    for i, text in enumerate(texts):
        chunk.append(text or "")
        size += len(chunk[-1])
        if size >= CHUNK_CHARS:
            yield first, chunk
            first, chunk, size = i + 1, [], 0
    if chunk:
        yield first, chunk


def encoded_texts(path: str, texts: list[str | None], end_id: int) -> Iterator[np.ndarray]:
    """The ids of each text (null as empty) with ``end_id`` appended, as unsigned 32-bit arrays."""
    own = encoder(path)
    for _, chunk in in_chunks(texts):
        ids, ends = own.encode(chunk)
        start = 0
        for end in ends.tolist():
            yield np.append(ids[start:end], np.uint32(end_id))
            start = end
