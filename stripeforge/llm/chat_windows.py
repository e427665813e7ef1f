r"""Format conversations as training texts that fit a token budget.

Each turn becomes ``<|im_start|>role``, a line break, its text and ``<|im_end|>``. Prefix sums of the turns' tokens choose
windows of whole turns. A window opens with the conversation's system turn and, as far as there is room, with the last turns
before it. Only assistant texts that no earlier window held count for the loss, so each is learned once.

``<|`` inside a text gets a backslash after ``<`` (one more where there are some), so no text can start or end a turn, and
:func:`read_turns` gives back exactly what went in. In roles, backslashes, line breaks and ``|`` are escaped.

A null text or role counts as empty. Turns go by number, those with the same number by role and text, those without a
number come last, on their own. Repeated rows are repeated turns. Rows without a ``conv_id`` are one conversation.
A turn that is longer than the budget gets a window for itself, the only case of a window beyond the budget.

A conversation is dealt out in parts of 4,096 turn numbers, so that a very long one is not left to one task; windows
end where a part ends. A task holds a few windows and one batch of turns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stripeforge.llm.tokens import open_tokenizer, ship_tokenizer
from stripeforge.llm.words import buffer_of, slices
from stripeforge.session import ship_package

#: Tokens of a window.
WINDOW_TOKENS = 2048
#: Tokens and turns before a window that it repeats at most.
HISTORY_TOKENS = 512
HISTORY_TURNS = 8

START, END = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE, LASTING_ROLE = "assistant", "system"
PART_TURNS = 4096
WINDOWS_TOGETHER = 500

WINDOW = ("conv_id long, part long, window int, text string, n_tokens long, n_turns int, n_repeated int, "
          "loss array<struct<start: long, length: long>>")


def _parts(chats: DataFrame) -> DataFrame:
    """Rows of ``chats`` with the part they belong to. Later parts also get what comes before them.

    ``place`` is 2 for a part's own turns, 1 for the last turns of the part before, and 0 for the turn that
    opens the conversation.
    """
    numbered = chats.select(F.col("conv_id").cast("long").alias("conv_id"),
                            F.coalesce(F.col("turn").cast("long"), F.lit(PART_TURNS << 40)).alias("turn"),
                            F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    numbered = numbered.withColumn("part", F.floor(F.col("turn") / PART_TURNS))
    at = lambda part, place: F.struct(part.alias("part"), F.lit(place).alias("place"))
    here, next_too = at(F.col("part"), 2), F.pmod("turn", F.lit(PART_TURNS)) >= PART_TURNS - HISTORY_TURNS
    copies = F.when(next_too, F.array(here, at(F.col("part") + 1, 1))).otherwise(F.array(here))
    own = numbered.select("conv_id", F.inline(copies), "turn", "role", "text")

    spans = (numbered.groupBy("conv_id").agg(F.min("turn").alias("turn"), F.min("part").alias("first"), F.max("part").alias("last"))
             .where("first < last").select(F.col("conv_id").alias("_id"), F.col("turn").alias("_turn"), "first"))
    same = F.col("conv_id").eqNullSafe(F.col("_id"))
    opening = (numbered.join(spans, same & (F.col("turn") == F.col("_turn"))).groupBy("_id", "_turn")
               .agg(F.min(F.struct("role", "text")).alias("opening")))
    later = (numbered.select("conv_id", "part").join(spans, same & (F.col("part") > F.col("first")))
             .select("conv_id", "part").distinct())
    before = later.join(opening, same).select("conv_id", "part", F.lit(0).alias("place"), F.col("_turn").alias("turn"),
                                              "opening.role", "opening.text")
    return own.unionByName(before)


def _rendered(part: pa.RecordBatch, bpe) -> Iterator[tuple]:
    """``(formatted turn, tokens, characters before its text, characters of its text, whether it is learned)``."""
    role = part.column("role")
    for plain, escaped in (("\\", "\\\\"), ("\n", "\\n"), ("|", "\\p")):
        role = pc.replace_substring(role, plain, escaped)
    text = pc.replace_substring_regex(part.column("text"), r"<(\\*)\|", r"<\\\1|")
    head = pc.binary_join_element_wise(START, role, "\n", "")
    turns = pc.binary_join_element_wise(head, text, END, "")
    data, offsets = buffer_of(turns)
    tokens = bpe.counts(data, offsets)[offsets[1:] - 1]
    return zip(turns.to_pylist(), tokens.tolist(), pc.utf8_length(head).to_pylist(), pc.utf8_length(text).to_pylist(),
               pc.equal(part.column("role"), LEARNED_ROLE).to_pylist())


class _Part:
    """Turns of one part of a conversation, of which the first ``new`` have been in windows."""

    def __init__(self, conv_id, part):
        self.name, self.lasting, self.turns, self.new, self.windows, self.opens = (conv_id, part), [], [], 0, 0, True

    def add(self, place: int, role: str, turn: tuple) -> None:
        if place == 0:
            self.opens, self.lasting = False, [turn] if role == LASTING_ROLE else []
            return
        if place == 1:
            self.new += 1
        elif self.opens and not self.turns and role == LASTING_ROLE:
            self.lasting = [turn]
        self.turns.append(turn)

    def take(self, budget: int, history: int, ended: bool) -> Iterator[tuple]:
        """The next windows. One that more turns might join waits until the part has ``ended``."""
        sums, start = np.r_[0, np.cumsum([t[1] for t in self.turns])].astype(np.int64), self.new
        while start < len(self.turns):
            inside = bool(self.lasting) and self.turns[0] is self.lasting[0]
            lasting = self.lasting if start or not inside else []
            room = budget - sum(t[1] for t in lasting)
            first = np.searchsorted(sums, max(sums[start] - history, sums[start + 1] - room))
            first = min(max(int(first), start - HISTORY_TURNS, int(inside)), start)
            end = max(int(np.searchsorted(sums, sums[first] + room, "right")) - 1, start + 1)
            if end >= len(self.turns) and not ended:
                break
            yield self._window(lasting + self.turns[first:start], self.turns[start:end])
            start = end
        gone = max(0, start - HISTORY_TURNS)
        self.turns, self.new = self.turns[gone:], start - gone

    def _window(self, repeated: list, new: list) -> tuple:
        at, loss = sum(len(t[0]) for t in repeated), []
        for turn, _, head, length, learned in new:
            if learned:
                loss.append({"start": at + head, "length": length})
            at += len(turn)
        every = repeated + new
        self.windows += 1
        return (*self.name, self.windows - 1, "".join(t[0] for t in every), sum(t[1] for t in every), len(every), len(repeated), loss)


_ARROW = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("window", pa.int32()), ("text", pa.string()), ("n_tokens", pa.int64()),
                    ("n_turns", pa.int32()), ("n_repeated", pa.int32()),
                    ("loss", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))])


def _together(windows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    held = []
    for window in windows:
        held.append(window)
        if len(held) == WINDOWS_TOGETHER:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), _ARROW)], schema=_ARROW)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), _ARROW)], schema=_ARROW)


def _format(name: str, budget: int, history: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        bpe, current = open_tokenizer(name), None
        for part in (p for b in batches for p in slices(b)):
            keys = zip(*(part.column(c).to_pylist() for c in ("conv_id", "part", "place", "role")))
            for (conv_id, number, place, role), turn in zip(keys, _rendered(part, bpe)):
                if current is None or current.name != (conv_id, number):
                    if current is not None:
                        yield from current.take(budget, history, True)
                    current = _Part(conv_id, number)
                current.add(place, role, turn)
            if current is not None:
                yield from current.take(budget, history, False)
        if current is not None:
            yield from current.take(budget, history, True)
    return lambda batches: _together(windows(batches))


def format_chats(chats: DataFrame, tokenizer: str, budget: int = WINDOW_TOKENS, history: int = HISTORY_TOKENS) -> DataFrame:
    """Windows of the conversations in ``chats`` (``conv_id, turn, role, text``).

    Returns ``conv_id, part, window`` (a conversation's windows in order), ``text``, ``n_tokens``, ``n_turns``, of which the first
    ``n_repeated`` were in earlier windows, and ``loss``, the places in ``text`` to learn (``start, length`` in characters).
    """
    ship_package(chats.sparkSession)
    name = ship_tokenizer(chats.sparkSession, tokenizer)
    return (_parts(chats).repartition("conv_id", "part").sortWithinPartitions("conv_id", "part", "place", "turn", "role", "text")
            .select("conv_id", "part", "place", "role", "text").mapInArrow(_format(name, budget, history), WINDOW))


def _plain(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """``(role, text)`` of each turn of a window."""
    for turn in text.split(START)[1:]:
        role, _, said = turn.partition("\n")
        yield re.sub(r"\\(.)", lambda m: {"n": "\n", "p": "|"}.get(m[1], m[1]), role), _plain(said.removesuffix(END))


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    current, done = None, []
    digest = lambda c: (c[0], c[1], c[2].hexdigest(), c[3], c[4].hexdigest(), c[5])
    for batch in batches:
        for window in batch.to_pylist():
            if current is None or current[0] != window["conv_id"]:
                done += [digest(current)] if current else []
                current = [window["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, said in list(read_turns(window["text"]))[window["n_repeated"]:]:
                current[1] += 1
                current[2].update(f"{role}\n{said}\n".encode())
            for span in window["loss"]:
                learned = _plain(window["text"][span["start"]:span["start"] + span["length"]])
                current[3] += len(learned)
                current[4].update(learned.encode())
            current[5] += len(window["text"])
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names)
            done = []
    if current:
        yield pa.RecordBatch.from_arrays([pa.array([c], k) for c, k in zip(digest(current), kinds)], names)


def read_back(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation say: digests of its turns and of the text to learn, each turn counted once.

    Returns ``conv_id, n_turns, turns_sha256`` (role, line break, text, line break for each turn), ``loss_chars, loss_sha256`` and
    ``formatted_chars``, the characters of all windows. Texts are read as they were before formatting.
    """
    ship_package(windows.sparkSession)
    return (windows.select("conv_id", "part", "window", "text", "n_repeated", "loss").repartition("conv_id")
            .sortWithinPartitions("conv_id", "part", "window").mapInArrow(
        _read_back, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))
