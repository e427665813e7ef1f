"""Find stretches of a text that repeat themselves at once, such as menus or looping output, and shorten them.

A run is a stretch of consecutive words that repeats with a period (words one period apart are equal), is at
least twice as long as its shortest period, and cannot be extended either way. Runs may overlap and nest.

Each text is read word by word into a suffix automaton. Its suffix links form a tree in which the path from a
word's state to the root holds all endings of the text read so far. As in a link-cut tree, reading a word claims
its whole path, so each part of the path tells where its endings were last seen, and how long the longest of them is.
When that place is no further back than the ending is long, the two meet and form a square. The word after it
extends the same square, or starts another one. Paths are kept as stacks along the heavy paths of the finished tree,
so each word costs a few steps.

Only stretches made of six-word windows that come again in the same stretch are read this way, since all words of a
run are in such windows. Texts without one have no runs.

A null text has no words. Rows are judged one by one, whatever their ids, so repeated rows give repeated results.
A task holds one text and the automaton of one stretch at a time (about 600 bytes a word of the stretch).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stripeforge.llm.words import Words, buffer_of, find_words, mixed, slices, window_hashes
from stripeforge.session import ship_package

#: Words of the shortest run.
LEAST_WORDS = 12

RUNS = "array<struct<start: long, length: long, period: long>>"


def _automaton(words: list) -> tuple[list[int], list[int], list[int]]:
    """Longest ending and suffix link of each state, and the state of each prefix."""
    longest, link, steps, ends, last = [0], [-1], [{}], [], 0
    for word in words:
        new = len(longest)
        longest.append(longest[last] + 1)
        link.append(0)
        steps.append({})
        at = last
        while at >= 0 and word not in steps[at]:
            steps[at][word] = new
            at = link[at]
        if at >= 0:
            onward = steps[at][word]
            if longest[onward] == longest[at] + 1:
                link[new] = onward
            else:
                part = len(longest)
                longest.append(longest[at] + 1)
                link.append(link[onward])
                steps.append(steps[onward].copy())
                link[onward] = link[new] = part
                while at >= 0 and steps[at].get(word) == onward:
                    steps[at][word] = part
                    at = link[at]
        ends.append(new)
        last = new
    return longest, link, ends


def _heavy_paths(longest: list[int], link: list[int]) -> list[int]:
    """The topmost state of the heavy path that each state is on."""
    order = np.argsort(np.array(longest), kind="stable").tolist()
    below, heavy, top = [1] * len(link), [-1] * len(link), list(range(len(link)))
    for state in reversed(order[1:]):
        above = link[state]
        below[above] += below[state]
        if heavy[above] < 0 or below[state] > below[heavy[above]]:
            heavy[above] = state
    for state in order[1:]:
        if heavy[link[state]] == state:
            top[state] = top[link[state]]
    return top


def find_runs(words: list, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of at least ``least`` words, by start, then period."""
    longest, link, ends = _automaton(words)
    top = _heavy_paths(longest, link)
    claims: list[list] = [[] for _ in link]  # (last end, longest ending) along each heavy path, the shortest on top
    until = {}
    for end, state in enumerate(ends):
        seen = -1
        while state > 0:
            head, size = top[state], longest[state]
            path = claims[head]
            deeper, seen = seen, path[-1][0] if path else -1
            while path:
                before, reach = path[-1]
                if before != deeper:  # else a longer ending was seen there too
                    period, common = end - before, min(reach, size)
                    if period <= common and period + common >= least:
                        until[end - common - period + 1, period] = end
                if reach <= size:
                    path.pop()
                if reach >= size:
                    break
            path.append((end, size))
            state = link[head]
    return sorted((start, end - start + 1, period) for (start, period), end in until.items())


def _stretches(words: Words, least: int) -> Iterator[tuple[int, int, int]]:
    """``(text, first word, end)`` of stretches in which all windows of half a run come more than once."""
    width = least // 2
    windows, owner = window_hashes(words.hashes, width), words.owner()
    at = np.flatnonzero(words.left()[:len(windows)] >= width)
    group = owner[at]
    while len(at):
        keys = windows[at] ^ mixed(group.astype(np.uint64) + np.uint64(1))
        order = np.argsort(keys)
        same = keys[order[1:]] == keys[order[:-1]]
        again = np.zeros(len(at), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        settled = again.all()
        at = at[again]
        breaks = np.flatnonzero((np.diff(at) > width) | (owner[at[1:]] != owner[at[:-1]])) + 1
        if settled:
            firsts, lasts = at[np.r_[0, breaks]], at[np.r_[breaks, len(at)] - 1]
            yield from zip(owner[firsts].tolist(), firsts.tolist(), (lasts + width).tolist())
            return
        group = np.zeros(len(at), np.int64)
        group[breaks] = 1
        group = np.cumsum(group)


def _collapse(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b)):
            data, offsets = buffer_of(part.column("text"))
            words, raw = find_words(data, offsets), data.tobytes()
            found = [[] for _ in range(part.num_rows)]
            for text, first, end in _stretches(words, least):
                stretch = [raw[a:b] for a, b in zip(words.starts[first:end].tolist(), words.ends[first:end].tolist())]
                skipped = first - int(words.first[text])
                found[text] += [(start + skipped, length, period) for start, length, period in find_runs(stretch, least)]
            texts = []
            for runs, a, b in zip(found, offsets.tolist(), offsets[1:].tolist()):
                kept = raw[a:b].split()
                if runs:
                    change = np.zeros(len(kept) + 1, np.int64)
                    for start, length, period in runs:
                        change[start + period] += 1
                        change[start + length] -= 1
                    kept = [kept[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
                texts.append(b" ".join(kept))
            flat = np.array([r for runs in found for r in runs], np.int64).reshape(-1, 3)
            starts = np.r_[0, np.cumsum([len(runs) for runs in found])].astype(np.int32)
            runs = pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(3)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(words.counts, pa.int64()), pa.ListArray.from_arrays(pa.array(starts), runs),
                 pa.array(texts, pa.string())], ["doc_id", "n_words", "runs", "collapsed"])
    return run


def collapse_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for each row of ``docs`` (``doc_id``, ``text``).

    ``runs`` lists ``start, length, period`` in words, by start, then period. ``collapsed`` is the text, with one blank
    between words, without the words that a run holds after its first period.
    """
    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _collapse(least), f"doc_id long, n_words long, runs {RUNS}, collapsed string")


def longest_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """The number of runs of each row of ``docs``, its longest run, and digests of all runs and of the collapsed text.

    Of several longest runs the first counts, then the one with the shortest period. Without runs its columns are null.
    """
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    first = lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))
    longest = F.array_max(F.transform("runs", first))
    return collapse_runs(docs, least).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
