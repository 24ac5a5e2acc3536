"""Stretches of text in which the same words come again and again.

The words of many documents are compressed together into one grammar: pairs of neighbours that occur
repeatedly become a symbol of their own, until one symbol stands for each document.  A periodic run
lies across the seam of some symbol's two halves.  So each symbol's seam is searched once, however
often its text occurs, and what is found there is carried to all places that the symbol stands for.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm import common

MIN_WORDS = 6
MIN_PERIODS = 4
PROBES = 4
"""Words compared before a possible period is checked in full."""


@dataclass
class Grammar:
    """Symbols that each stand for two others; the first ``n_words`` numbers are plain words."""

    n_words: int
    left: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    right: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    place: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    """Where the symbol's text occurs first."""
    lengths: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    rounds: list[int] = field(default_factory=list)
    """Number of symbols before each round; a symbol's halves come from earlier rounds."""

    def add(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """New symbols for the given pairs."""
        self.rounds.append(len(self.left))
        lengths = self.length(left) + self.length(right)
        first = self.n_words + len(self.left)
        for name, new in (("left", left), ("right", right), ("place", place), ("lengths", lengths)):
            setattr(self, name, np.concatenate([getattr(self, name), new]))
        return np.arange(first, first + len(left))

    def length(self, symbols: np.ndarray) -> np.ndarray:
        """Number of words that each symbol stands for."""
        found = np.ones(len(symbols), np.int64)
        rule = symbols >= self.n_words
        found[rule] = self.lengths[symbols[rule] - self.n_words]
        return found


def alternate(at: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """Every second one of each chain in ``at``, from its start; ``linked``: to the one before."""
    starts = np.maximum.accumulate(np.where(linked, 0, np.arange(len(at))))
    return at[(np.arange(len(at)) - starts) % 2 == 0]


def compress(words: np.ndarray, ends: np.ndarray) -> tuple[Grammar, np.ndarray]:
    """The grammar of the documents whose words end at ``ends``, and the symbol of each one.

    Of overlapping pairs the more frequent one is replaced first, and pairs that don't compete are
    replaced in the same round.  Equally frequent ones are put in a random order: by their words,
    ranks could rise all along a repeated text, and a round would replace only its last pair.  What
    is left when no pair recurs is paired in turn.  Documents must not be empty.
    """
    n = len(words)
    grammar, text = Grammar(int(words.max()) + 1), words.astype(np.int64)
    after, before = np.arange(1, n + 2), np.arange(-1, n)  # neighbours; n stands for none
    after[ends - 1], before[np.append(0, ends[:-1])] = n, n
    rank, gone = np.full(n + 1, -1), np.zeros(n + 1, bool)
    gone[n] = True
    random = np.random.default_rng(0)
    live = np.flatnonzero(after[:n] < n)  # where a pair may recur
    while len(live):
        pairs = (text[live] << 32) + text[after[live]]
        _, number, count = np.unique(pairs, return_inverse=True, return_counts=True)
        count, number = count[number], random.permutation(len(count))[number]
        live, number, count = (x[count > 1] for x in (live, number, count))
        rank[live] = count * n + number
        best = live[(rank[live] >= rank[before[live]]) & (rank[live] >= rank[after[live]])]
        at = alternate(best, before[best] == np.append(-1, best[:-1]))
        _, first, number = np.unique(rank[at], return_index=True, return_inverse=True)
        rank[live] = -1
        second = after[at]
        text[at] = grammar.add(text[at[first]], text[second[first]], at[first])[number]
        gone[second] = True
        after[at] = after[second]
        before[after[at]] = at
        changed = np.zeros(n + 1, bool)
        for places in (live, at, before[at]):
            changed[places] = True
        live = np.flatnonzero(changed & ~gone)
        live = live[after[live] < n]
    place = np.flatnonzero(~gone)
    text, document = text[place], np.searchsorted(ends, place, "right")
    while len(text) > len(ends):
        inside = np.flatnonzero(document[:-1] == document[1:])
        at = alternate(inside, np.diff(inside, prepend=-2) == 1)
        text[at] = grammar.add(text[at], text[at + 1], place[at])
        keep = np.ones(len(text), bool)
        keep[at + 1] = False
        text, place, document = text[keep], place[keep], document[keep]
    return grammar, text


def stretch(words: np.ndarray, start: int, end: int, at: int, period: int) -> tuple[int, int]:
    """How far the repetition of the word ``at`` one period later goes on between start and end."""
    apart = words[start:end - period] != words[start + period:end]
    before, behind = apart[:at - start][::-1], apart[at - start:]
    first = at - int(before.argmax()) if before.any() else start
    last = at + int(behind.argmax()) if behind.any() else end - period
    return first, last + period


def search_seams(words: np.ndarray, grammar: Grammar) -> np.ndarray:
    """Runs across the seam of each symbol, as rows of symbol, start in it, length and period.

    A run holds two periods on one side of the seam at least.  So the two words at the seam occur
    again on that side, one period away: only such distances are tried, shortest first.
    """
    n, found = len(words), []
    pairs = (words[:-1] << 32) + words[1:]
    _, number = np.unique(pairs, return_inverse=True)
    keys = np.sort(number * n + np.arange(n - 1))  # all places of each pair of words in turn
    order, nth = keys % n, np.empty(n - 1, np.int64)
    nth[order] = np.arange(n - 1)
    large = np.flatnonzero(grammar.lengths >= MIN_WORDS)
    start = grammar.place[large]
    end = start + grammar.lengths[large]
    seam = start + grammar.length(grammar.left[large]) - 1  # its last word before
    for side in (-1, 1):
        room = np.minimum(np.where(side < 0, seam + 1 - start, end - seam - 1) // 2,
                          (end - start) // MIN_PERIODS)
        at, todo = nth[seam] + side, np.arange(len(large))
        while len(todo):
            todo = todo[(at[todo] >= 0) & (at[todo] < n - 1)]
            here, there = seam[todo], order[at[todo]]
            period = (there - here) * side
            near = (period > 0) & (period <= room[todo]) & (number[here] == number[there])
            todo, here, period = todo[near], here[near], period[near]
            fits = np.ones(len(todo), bool)
            for i in range(1, PROBES):
                own = here + (i + 1 if side > 0 else -i)
                inside = np.flatnonzero(fits & (i < period))
                fits[inside] = (words[own[inside]] == words[own[inside] + side * period[inside]])
            at[todo] += side
            for i, p in zip(todo[fits].tolist(), period[fits].tolist(), strict=True):
                a, b = stretch(words, start[i], end[i], seam[i] - (p if side < 0 else 0), p)
                twice = (seam[i] + 1 - a if side < 0 else b - seam[i] - 1) // 2
                if p <= twice and b - a >= max(MIN_WORDS, MIN_PERIODS * p):
                    found.append((large[i], a - start[i], b - a, p))
                    # Other periods that fit twice into this side of the run are multiples of it.
                    key = number[seam[i]] * n + seam[i] + side * twice
                    beyond = int(np.searchsorted(keys, key, "left" if side < 0 else "right"))
                    at[i] = min(at[i], beyond - 1) if side < 0 else max(at[i], beyond)
    return np.array(found, np.int64).reshape(-1, 4)


def carry(grammar: Grammar, roots: np.ndarray, starts: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Rows of start, length and period for all places that symbols with runs stand for."""
    holds = np.zeros(grammar.n_words + len(grammar.left), bool)
    own = holds.copy()
    own[grammar.n_words + runs[:, 0]] = True
    for first, last in zip(grammar.rounds, [*grammar.rounds[1:], len(grammar.left)], strict=True):
        rules = slice(grammar.n_words + first, grammar.n_words + last)
        holds[rules] = (own[rules] | holds[grammar.left[first:last]]
                        | holds[grammar.right[first:last]])
    runs = runs[np.argsort(runs[:, 0], kind="stable")]
    symbol, place, found = roots, starts, [np.zeros((0, 3), np.int64)]
    while len(symbol):
        symbol, place = symbol[holds[symbol]], place[holds[symbol]]
        rule = symbol - grammar.n_words
        low, high = (np.searchsorted(runs[:, 0], rule, side) for side in ("left", "right"))
        width = high - low
        each = np.repeat(low - (np.cumsum(width) - width), width) + np.arange(width.sum())
        found.append(runs[each, 1:] + np.repeat(place, width)[:, None] * np.array([1, 0, 0]))
        symbol = np.concatenate([grammar.left[rule], grammar.right[rule]])
        place = np.concatenate([place, place + grammar.length(grammar.left[rule])])
    return np.concatenate(found)


def largest(runs: np.ndarray) -> np.ndarray:
    """Runs that are no part of another one of the same period, by start and period."""
    start, length, period = runs[np.lexsort((-runs[:, 1], runs[:, 0], runs[:, 2]))].T
    reach = start + length + period * (start + length).max(initial=0)  # grows from period to period
    whole = reach > np.append(-1, np.maximum.accumulate(reach)[:-1])
    start, length, period = start[whole], length[whole], period[whole]
    return np.column_stack([start, length, period])[np.lexsort((period, start))]


def find_runs(texts: list[list[bytes]]) -> list[np.ndarray]:
    """For each text, rows of start, length and period of its runs, by start and period."""
    found = [np.zeros((0, 3), np.int64)] * len(texts)
    words = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode().indices
    words = words.to_numpy().astype(np.int64)
    full = [i for i, t in enumerate(texts) if t]
    if len(words) < MIN_WORDS:
        return found
    ends = np.cumsum([len(texts[i]) for i in full])
    grammar, roots = compress(words, ends)
    starts = np.append(0, ends[:-1])
    runs = largest(carry(grammar, roots, starts, search_seams(words, grammar)))
    cuts = np.searchsorted(runs[:, 0], ends)
    for i, start, some in zip(full, starts, np.split(runs, cuts), strict=False):
        found[i] = some - np.array([start, 0, 0])
    return found


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by a space, of each run only its first period."""
    if len(runs):
        steps = np.zeros(len(words) + 1, np.int64)
        np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
        np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
        words = [w for w, inside in zip(words, np.cumsum(steps).tolist(), strict=False) if not inside]
    return b" ".join(words)


def find_repetitions(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs`` and ``collapsed`` (text) of each document.

    A run is a stretch of words that repeats with a smallest ``period``, at least 4 times and over 6
    words or more, and can't be made longer; it has ``start`` (word number from 0) and ``length``.
    ``collapsed`` keeps one period of each run, with single spaces between words.  NULL and empty
    texts have no words.  Ids are unique as :func:`common.unique_documents` makes them, and other
    columns don't matter.
    """
    def compute(batch: pa.RecordBatch) -> dict:
        texts = [t.split() for t in common.utf8(batch)]
        found = find_runs(texts)
        rows = np.concatenate(found)
        cuts = np.cumsum([0, *map(len, found)])
        runs = pa.StructArray.from_arrays(list(rows.T.copy()), ["start", "length", "period"])
        return {"doc_id": batch["doc_id"], "n_words": pa.array(map(len, texts), pa.int64()),
                "runs": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), runs),
                "collapsed": [collapse(*x).decode() for x in zip(texts, found, strict=True)]}

    return common.map_texts(common.unique_documents(docs), compute,
                            "doc_id long, n_words long, "
                            "runs array<struct<start: long, length: long, period: long>>, "
                            "collapsed string")


def most_repeated(runs: Column) -> Column:
    """The run that repeats most often, the first of equal ones; NULL without runs."""
    def order(a: Column, b: Column) -> Column:
        repeats = b["length"] * a["period"] - a["length"] * b["period"]
        return F.coalesce(*(F.when(x != 0, F.signum(x).cast("int")) for x in (
            repeats, a["start"] - b["start"], a["period"] - b["period"])), F.lit(0))

    return F.get(F.array_sort(runs, order), 0)


def repetition_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, its most repeated one, and digests of runs and kept words."""
    lines = F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.col("best")
    return (find_repetitions(docs).withColumn("best", most_repeated(F.col("runs")))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"),
                    best["start"].alias("start"), best["length"].alias("length"),
                    best["period"].alias("period"),
                    F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
