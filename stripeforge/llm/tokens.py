"""Exact token counts at every prefix of a text, and token ids, for byte-level BPE vocabularies.

A byte-level BPE tokenizer first splits a text into pieces (a word with its leading space, a
number, punctuation, white space) and merges bytes only inside a piece. So pieces are found
for a whole batch at once, each different piece is worked out once, and texts are put together
from them.

Counts come from a dynamic program over the prefixes of a piece: the last token of a prefix is
the one that fits the last token of the rest, so each prefix takes its count from a shorter one.
With the counts at hand, a question such as "how much of this text fits into 1,024 tokens?"
needs no further encoding.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stripeforge.llm.words import buffer_of, code_points, slices, words_within
from stripeforge.session import ship_package
from stripeforge.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
KNOWN_PIECES = 300_000
LETTER, NUMBER, SPACE, OTHER = range(4)
_WHITE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def tokenizer_path(name: str = TOKENIZER, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ship_tokenizer(spark: SparkSession, path: str) -> str:
    """Send a vocabulary file to all executors; returns the name to open it by."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


@cache
def _kinds() -> np.ndarray:
    kinds = np.full(0x110000, OTHER, np.uint8)
    for code in range(0x110000):
        kinds[code] = {"L": LETTER, "N": NUMBER}.get(unicodedata.category(chr(code))[0], OTHER)
    kinds[_WHITE] = SPACE
    return kinds


def find_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte offsets at which pieces start, the number of the first piece of each text, and start and end of
    the last character of white space where several come before a word (they are split for the word's sake)."""
    at, code = code_points(data)
    kinds = _kinds()[code]
    n = len(at)
    if not n:
        return at, np.zeros(len(offsets), np.int64), np.zeros((0, 2), np.int64)
    opens = np.zeros(n + 1, bool)
    opens[np.searchsorted(at, offsets)] = True
    opens[n] = True
    starts = opens[:n].copy()
    starts[1:] |= kinds[1:] != kinds[:-1]
    last = np.flatnonzero((kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & ~opens[1:n])
    several = last[~starts[last]]
    starts[last] = True
    starts[last[data[at[last]] == 32] + 1] = False

    quote = np.flatnonzero((data[at[:-1]] == 39) & starts[:-1] & (kinds[1:] == LETTER) & ~opens[1:n])
    one = data[at[quote + 1]]
    two = np.where(opens[quote + 2], 0, data[at[np.minimum(quote + 2, n - 1)]])
    short = np.isin(one, list(b"stmd"))
    long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    starts[quote[short | long] + 1] = False
    ends = np.r_[quote[short] + 2, quote[long] + 3]
    starts[ends[ends < n]] = True
    pieces = at[starts]
    return pieces, np.searchsorted(pieces, offsets), np.stack([at[several], at[several + 1]], axis=1)


def _distinct_pieces(data: np.ndarray, starts: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """Different pieces, and which of them each piece is."""
    words = words_within(data, np.r_[starts, len(data)], np.ones(len(data), bool))
    _, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
    raw = data.tobytes()
    return [raw[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())], which


def _put_together(parts: list[bytes], which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 32-bit values of the chosen parts one after the other, and how many each has."""
    sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
    begins, counts = (np.cumsum(sizes) - sizes)[which], sizes[which]
    shift = begins - (np.cumsum(counts) - counts)
    return np.frombuffer(b"".join(parts), np.uint32)[np.repeat(shift, counts) + np.arange(counts.sum())], counts


class _Known(dict):
    """Values of pieces seen before; starts afresh when there are too many."""

    def of(self, pieces: list[bytes], work: Callable[[list[bytes]], list[bytes]]) -> list[bytes]:
        if len(self) > KNOWN_PIECES:
            self.clear()
        new = [p for p in pieces if p not in self]
        self.update(zip(new, work(new)))
        return [self[p] for p in pieces]


class ByteLevelBpe:
    """A byte-level BPE vocabulary in a ``tokenizers`` file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split = spec["pre_tokenizer"] or {}
        if (spec["model"]["type"], split.get("type"), split.get("add_prefix_space"), spec["normalizer"]) != (
                "BPE", "ByteLevel", False, None):
            raise ValueError(f"{path} is no plain byte-level BPE tokenizer")
        self.library = Tokenizer.from_file(path)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.any_special = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))))
        letters = _byte_letters()
        spelled = lambda token: bytes(letters[c] for c in token)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.ranks = {(spelled(a), spelled(b)): k for k, (a, b) in enumerate(merges)}
        self.tokens = {spelled(t) for t in spec["model"]["vocab"] if t not in self.special}
        self.longest = max(map(len, self.tokens))
        self.stands = lru_cache(1 << 20)(self._stands)
        self.known_counts, self.known_ids = _Known(), _Known()

    def _merged(self, text: bytes) -> list[bytes]:
        parts = [text[i:i + 1] for i in range(len(text))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(pair, 1 << 30), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 30:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _stands(self, before: bytes, token: bytes) -> bool:
        """Whether encoding the two tokens' text gives just these tokens."""
        return self._merged(before + token) == [t for t in (before, token) if t]

    def prefix_counts(self, piece: bytes) -> list[int]:
        """Tokens of each prefix of one piece, from one byte to all."""
        counts, last, tokens, stands = [0], [b""], self.tokens, self.stands
        for end in range(1, len(piece) + 1):
            for start in range(max(0, end - self.longest), end):
                token = piece[start:end]
                if token in tokens and stands(last[start], token):
                    counts.append(counts[start] + 1)
                    last.append(token)
                    break
        if piece in (b"'re", b"'ve", b"'ll"):
            counts[2] = 2
        return counts[1:]

    def _counts_of(self, pieces: list[bytes]) -> list[bytes]:
        return [np.array(self.prefix_counts(p), np.uint32).tobytes() for p in pieces]

    def counts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each byte, the tokens of its text up to and with it; exact where a character ends."""
        starts, first, spaces = find_pieces(data, offsets)
        if not len(starts):
            return np.zeros(0, np.int64)
        pieces, which = _distinct_pieces(data, starts)
        inside, sizes = _put_together(self.known_counts.of(pieces, self._counts_of), which)
        totals = inside[np.cumsum(sizes) - 1].astype(np.int64)
        before = np.cumsum(totals) - totals
        before -= np.repeat(before[np.minimum(first[:-1], len(before) - 1)], np.diff(first))
        out = np.repeat(before, sizes) + inside
        raw = data.tobytes()
        for space, end in spaces.tolist():  # a prefix that ends here has all of the white space in one piece
            k = np.searchsorted(starts, space) - 1
            out[end - 1] = before[k] + self.prefix_counts(raw[starts[k]:end])[-1]
        return out

    def _ids_of(self, pieces: list[bytes]) -> list[bytes]:
        encoded = self.library.encode_batch_fast([p.decode() for p in pieces], add_special_tokens=False)
        return [np.array(e.ids, np.uint32).tobytes() for e in encoded]

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts one after the other, and how many each text has."""
        texts = pc.fill_null(texts, "")
        plain = ~self.has_special(texts)
        data, offsets = buffer_of(texts if plain.all() else pc.if_else(pa.array(plain), texts, ""))
        starts, first, _ = find_pieces(data, offsets)
        values, counts = np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        if len(starts):
            pieces, which = _distinct_pieces(data, starts)
            values, sizes = _put_together(self.known_ids.of(pieces, self._ids_of), which)
            counts = np.diff(np.r_[0, np.cumsum(sizes)][first])
        if plain.all():
            return values, counts
        parts = np.split(values, np.cumsum(counts)[:-1])
        for i in np.flatnonzero(~plain):
            parts[i] = np.array(self.library.encode(texts[int(i)].as_py(), add_special_tokens=False).ids, np.uint32)
        return np.concatenate(parts), np.array([len(p) for p in parts])

    def has_special(self, texts: pa.Array) -> np.ndarray:
        """Texts that hold a special token's string, which the library takes as that token."""
        found = np.zeros(len(texts), bool)
        for content in self.special:
            found |= np.asarray(pc.match_substring(texts, content))
        return found

    def text_counts(self, text: str) -> np.ndarray:
        """Like :meth:`counts` for one text, which may hold special tokens."""
        found = [(m.start(), m.end()) for m in self.any_special.finditer(text)] if self.special else []
        cuts = [0, *(end for _, end in found), len(text)]
        data, offsets = buffer_of(pa.array([text[a:b] for a, b in zip(cuts, cuts[1:])], pa.string()))
        counts, before = self.counts(data, offsets), 0
        for k, (a, b) in enumerate(zip(offsets.tolist(), offsets[1:].tolist())):
            if k < len(found):
                at = b - len(text[slice(*found[k])].encode())
                counts[b - 1] = (counts[at - 1] if at > a else 0) + 1
            if b > a:
                counts[a:b] += before
                before = counts[b - 1]
        return counts


def _byte_letters() -> dict[str, int]:
    """Byte-level vocabularies spell printable bytes as themselves and the others from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


@cache
def open_tokenizer(name: str) -> ByteLevelBpe:
    """The vocabulary file that :func:`ship_tokenizer` sent, opened once in each worker."""
    return ByteLevelBpe(SparkFiles.get(name))


def _count(name: str, limit: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = open_tokenizer(name)
        for part in (p for b in batches for p in slices(b)):
            texts = pc.fill_null(part.column("text"), "")
            data, offsets = buffer_of(texts)
            counts = bpe.counts(data, offsets)
            ends = np.r_[(data[1:] & 0xC0) != 0x80, True][:len(data)]
            own = [counts[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
            for i in np.flatnonzero(bpe.has_special(texts)):
                own[i] = bpe.text_counts(texts[int(i)].as_py())
            total = [int(c[-1]) if len(c) else 0 for c in own]
            fitting = [len(c) if t <= limit else int(np.r_[-1, np.flatnonzero((c <= limit) & ends[a:a + len(c)])][-1]) + 1
                       for c, t, a in zip(own, total, offsets)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(offsets)), pa.array(total, pa.int64()),
                 pa.array(fitting, pa.int64())], ["doc_id", "n_bytes", "n_tokens", "fitting_bytes"])
    return run


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, fitting_bytes`` for each row of ``docs`` (``doc_id``, ``text``).

    ``fitting_bytes`` is the length of the longest prefix of at most ``limit`` tokens.
    Null texts count as empty; rows are counted one by one, whatever their ids.
    """
    ship_package(docs.sparkSession)
    name = ship_tokenizer(docs.sparkSession, tokenizer)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _count(name, limit), "doc_id long, n_bytes long, n_tokens long, fitting_bytes long")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed the limit."""
    counted = count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_path())
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
