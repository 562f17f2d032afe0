"""Periodic runs: stretches of a text whose words repeat with a fixed period.

Stuck generators and copied menus leave passages such as ``the cat the cat
the cat the cat``.  They are found with a dictionary of basic factors: for
every power of two, stretches of that many words get names, so that equal
stretches have equal names.  Where one name follows itself three times at
equal distances of at most twice its length, the distance is proposed as a
period.  A proposal is extended to both sides as far as the words agree, and
the same run found at two lengths counts once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 6
LEAST_REPEATS = 4
#: Texts are searched together until they have this many words.
WORDS_AT_ONCE = 1 << 19


def periodic_runs(words: np.ndarray, longest: int, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs in an array of word numbers, by start, then period.

    A run has at least ``least_words`` words and ``least_repeats`` periods,
    three or more; its period is its smallest one, and no neighbouring word
    continues it.  ``longest`` bounds the length of a run.
    """
    runs = set()
    at, keys, length = np.arange(len(words)), words, 1
    while len(at) > 2 and length <= max(longest // 2, 1):
        order = np.argsort(keys, kind="stable")
        at, keys = at[order], keys[order]
        again = keys[1:] == keys[:-1]
        gaps = np.diff(at)
        # Shorter distances were proposed by shorter stretches.
        proposed = again[:-1] & again[1:] & (gaps[:-1] == gaps[1:]) & (gaps[:-1] <= 2 * length) & (2 * gaps[:-1] > length)
        runs.update(_extended(words, at[:-2][proposed], gaps[:-1][proposed], length))
        # A stretch that occurs once has no longer one that occurs twice.
        names = np.full(len(words) + length, -1)
        repeated = np.append(again, False) | np.append(False, again)
        names[at[repeated]] = np.append(0, np.cumsum(~again))[repeated]
        at = np.flatnonzero((names[:-length] >= 0) & (names[length:] >= 0))
        keys = names[at] * len(words) + names[at + length]
        length *= 2
    return sorted((start, size, period) for start, size, period in runs if size >= max(least_words, least_repeats * period))


def _extended(words: np.ndarray, starts: np.ndarray, periods: np.ndarray, length: int) -> Iterator[tuple[int, int, int]]:
    """The whole runs around proposals; neighbouring proposals of one period lie in one run."""
    order = np.lexsort((starts, periods))
    starts, periods = starts[order], periods[order]
    breaks = np.flatnonzero((np.diff(starts) != 1) | (np.diff(periods) != 0)) + 1
    for first, last in zip(np.append(0, breaks), np.append(breaks, len(starts)) - 1) if len(starts) else ():
        period, left = int(periods[first]), int(starts[first])
        right = int(starts[last]) + length + (period if length >= period else 0)
        while left > 0 and words[left - 1] == words[left - 1 + period]:
            left -= 1
        while right + period < len(words) and words[right] == words[right + period]:
            right += 1
        yield left, right + period - left, period


def _searched(texts: list[bytes | None]) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    """Runs of every text, and its words without the repeats, joined by single spaces."""
    split, numbers, ends, known = [], [], [0], {}
    for text in texts:
        words = (text or b"").split()
        known.clear()
        first = ends[-1]  # numbers of different texts differ, so no run crosses from one to the next
        numbers.append(np.fromiter((first + known.setdefault(w, len(known)) for w in words), np.int64, len(words)))
        split.append(words)
        ends.append(first + len(words))
    runs = periodic_runs(np.concatenate(numbers), max(map(len, split)))
    dropped = np.zeros(ends[-1] + 1, np.int64)
    for start, length, period in runs:
        dropped[start + period] += 1
        dropped[start + length] -= 1
    dropped = np.cumsum(dropped) > 0
    nth = 0
    for words, first, end in zip(split, ends, ends[1:]):
        own = []
        while nth < len(runs) and runs[nth][0] < end:
            start, length, period = runs[nth]
            own.append((start - first, length, period))
            nth += 1
        kept = [w for w, gone in zip(words, dropped[first:end].tolist()) if not gone] if own else words
        yield own, b" ".join(kept)


def find_runs(docs: DataFrame) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to ``docs (text, ...)``, replacing columns of these names.

    Words are runs of anything but the six ASCII white-space characters and
    are numbered from 0.  ``runs`` holds ``(start, length, period)`` in words.
    ``collapsed`` is the text's words joined by single spaces, where each run
    is cut to its first period.  A null or blank text has no runs and an empty
    ``collapsed``.  Every row is judged by itself, whatever its id.
    """

    @F.arrow_udf("struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>")
    def search(texts: pa.Array) -> pa.Array:
        found, waiting, size = [], [], 0
        for text in texts.cast(pa.binary()):
            waiting.append(text.as_py())
            size += len(waiting[-1] or b"") // 4
            if size >= WORDS_AT_ONCE:
                found += _searched(waiting)
                waiting, size = [], 0
        found += _searched(waiting) if waiting else ()
        offsets = np.cumsum([0, *(len(runs) for runs, _ in found)])
        flat = np.array([run for runs, _ in found for run in runs], np.int64).reshape(-1, 3)
        fields = pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], ["start", "length", "period"])
        collapsed = pa.array([text for _, text in found], pa.binary()).cast(pa.string())
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), fields), collapsed], ["runs", "collapsed"])

    found = docs.withColumn("_found", search("text"))
    return found.withColumns({"runs": F.col("_found.runs"), "collapsed": F.col("_found.collapsed")}).drop("_found")
