"""Restoring disguised words: a noisy channel over a character language model.

Writers hide words from filters by look-alike symbols (``1d10t``), stretched letters
(``idiooot``) and blanks or marks between letters (``i d i o t``). Each such word is a
lattice of readings; the best path under a character trigram model of the whole
collection and the cost of each disguise is the restored word. Where letters stand
apart, the path also says where one word ends and the next begins.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Letters that the model knows; 0 stands for the end of a word and anything else.
ALPHABET = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïñòóôõöøùúûüýÿœ"
SIZE = len(ALPHABET) + 1
_CODE = {c: i + 1 for i, c in enumerate(ALPHABET)}
_TABLE = np.zeros(0x200, np.int64)
for _c, _i in _CODE.items():
    _TABLE[ord(_c)] = _i

# Letters that each symbol is written for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "bg", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e",
}
# Log probabilities of one look-alike, of a stretched letter read once, and of a mark between letters.
LOOKALIKE, STRETCHED, MARK = -1.0, -0.5, -0.5
# Log probability that a word is none of the known ones.
UNKNOWN = -5.0

# Letters up to which a spelled-out run is also read as a single word.
LONGEST = 24

_LETTER = r"[^\W\d_]"
_SYMBOLS = re.escape("".join(LOOKALIKES))
_EDGES = re.compile(rf"^[^\w{_SYMBOLS}]+|[^\w]+$")
_DISGUISED = re.compile(
    rf"(?=.*{_LETTER})(?=.*[{_SYMBOLS}])[\w{_SYMBOLS}]+"  # look-alikes among letters
    rf"|(?=.*(.)\1\1){_LETTER}+"  # a letter three times in a row
    rf"|{_LETTER}(?:[.*_-]{_LETTER}){{3,}}"  # marks between letters
)
# Letters and look-alikes, as they stand in a row of single characters.
_SPELLED = re.compile(rf"(?:{_LETTER}|[{_SYMBOLS}])+")
_FIRST = re.compile(rf"[^\w{_SYMBOLS}]+({_LETTER})")
_LAST = re.compile(rf"({_LETTER})\W+")


def trigram_counts(docs: DataFrame) -> np.ndarray:
    """Counts of all character trigrams in the words of ``docs.text``, as a SIZE x SIZE x SIZE array.

    Every word counts as preceded by two ends and followed by one.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SIZE**3, np.int64)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
                codes = np.where(points < len(_TABLE), _TABLE[np.minimum(points, len(_TABLE) - 1)], 0)
                codes = codes[np.append(True, (codes[1:] > 0) | (codes[:-1] > 0))] if len(codes) else codes
                codes = np.concatenate([[0, 0], np.repeat(codes, np.where(codes == 0, 2, 1)), [0, 0]])
                total += np.bincount((codes[:-2] * SIZE + codes[1:-1]) * SIZE + codes[2:], minlength=SIZE**3)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["trigram", "n"])

    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "trigram bigint, n bigint")
    out = np.zeros(SIZE**3)
    for row in counted.groupBy("trigram").agg(F.sum("n").alias("n")).collect():  # at most SIZE ** 3 rows
        out[row.trigram] = row.n
    return out.reshape(SIZE, SIZE, SIZE)


def _written(path: tuple | None) -> str:
    """The letters along a path of (path before, letters)."""
    out = []
    while path:
        path, letters = path
        out.append(letters)
    return "".join(reversed(out))


class Restorer:
    """Finds disguised words in texts and reads them by the trigram ``counts``.

    ``words`` (how often each is used) tells where words end that are written letter by letter.
    """

    def __init__(self, counts: np.ndarray, words: dict[str, int] | None = None):
        total = sum((words or {}).values())
        self.words = {w: math.log(n / total) for w, n in (words or {}).items()}
        self.beginnings = {w[:i] for w in self.words for i in range(1, len(w) + 1)}
        pairs = counts.sum(0)
        after_one = (pairs + 0.1) / (pairs.sum(1, keepdims=True) + 0.1 * SIZE)
        self.logs = np.log((counts + 2 * after_one) / (counts.sum(2, keepdims=True) + 2)).astype(np.float32)
        self.read = lru_cache(maxsize=200_000)(self._read)
        self.spelled = lru_cache(maxsize=20_000)(self._spelled)

    def _readings(self, word: str) -> list[list[tuple[str, float]]]:
        steps = []
        for run in re.finditer(r"(.)\1*", word):
            c, n = run[1], len(run[0])
            if c in " .*_-":
                steps.append([("", MARK)])
                continue
            letters = [(x, LOOKALIKE * n) for x in LOOKALIKES[c]] if c in LOOKALIKES else [(c, 0.0)]
            steps.append([(x * k, cost + (STRETCHED if k < n else 0.0)) for x, cost in letters for k in range(1, min(n, 2) + 1)])
        return steps

    def _read(self, word: str) -> str:
        """The most probable letters behind ``word`` (Viterbi over the last two letters)."""
        best: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
        for step in self._readings(word):
            then: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (score, path) in best.items():
                for letters, cost in step:
                    x, y, s = a, b, score + cost
                    for c in letters:
                        z = _CODE.get(c, 0)
                        s += float(self.logs[x, y, z])
                        x, y = y, z
                    if (x, y) not in then or then[x, y][0] < s:
                        then[x, y] = (s, (path, letters))
            best = then
        return _written(max(((s + float(self.logs[a, b, 0]), path) for (a, b), (s, path) in best.items()), key=lambda x: x[0])[1])

    def _spelled(self, run: str) -> list[str]:
        """The words behind letters and look-alikes that stand apart: as one, and as the most probable words in a row.

        A path is inside a known word, which costs its frequency, or in another one, which costs its trigrams.
        """
        live: dict[str | tuple[int, int], tuple[float, tuple | None]] = {}
        end: tuple[float, tuple | None] = (0.0, None)
        for before, c in zip(" " + run, run):
            step = [(x, LOOKALIKE) for x in LOOKALIKES[c]] if c in LOOKALIKES else [(c, 0.0)]
            then: dict[str | tuple[int, int], tuple[float, tuple | None]] = {}
            for state, (score, path) in [*live.items(), ("", end), ((0, 0), (end[0] + UNKNOWN, end[1]))]:
                for letter, cost in step:
                    if isinstance(state, str):
                        key, s = state + letter, score + cost
                        if key not in self.beginnings:
                            continue
                    else:
                        z = _CODE.get(letter, 0)
                        key, s = (state[1], z), score + cost + float(self.logs[state[0], state[1], z])
                    if key not in then or then[key][0] < s:
                        then[key] = (s, (path, letter))
                if c == before and state in live and (state not in then or then[state][0] < score + STRETCHED):
                    then[state] = (score + STRETCHED, path)
            live = then
            ends = ((s + (self.words.get(k, -np.inf) if isinstance(k, str) else float(self.logs[k[0], k[1], 0])), path) for k, (s, path) in live.items())
            score, path = max(ends, key=lambda x: x[0])
            end = (score, (path, " "))
        whole = [self.read(run)] if len(run) <= LONGEST else []
        return list(dict.fromkeys([*whole, *_written(end[1]).split()]))

    def restored(self, word: str) -> str | None:
        """What ``word`` (lower-case, without blanks) reads as if it is disguised."""
        bare = _EDGES.sub("", word)
        return self.read(bare) if _DISGUISED.fullmatch(bare) else None

    def spaced_out(self, words: list[str]) -> list[str]:
        """The words behind four and more single letters or look-alikes in a row."""
        single = np.fromiter(map(len, words), np.int64, len(words)) == 1
        edges = np.flatnonzero(np.diff(np.concatenate([[False], single, [False]])))
        found = []
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if b - a < 2:
                continue
            # The outer letters may carry quotes or the end of the sentence.
            first = _FIRST.fullmatch(words[a - 1]) if a else None
            last = _LAST.fullmatch(words[b]) if b < len(words) else None
            line = (first[1] if first else "") + "".join(words[a:b]) + (last[1] if last else "")
            for run in _SPELLED.findall(line):
                if len(run) >= 4 and any(map(str.isalpha, run)):
                    found += self.spelled(run)
        return found
