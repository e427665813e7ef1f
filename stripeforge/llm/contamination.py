"""Find benchmark items in documents, also with other numbers, names or units filled in.

1. Texts become templates: numbers, units of measure and capitalised words are replaced by typed
   placeholders, once with and once without those for names. Windows of template words
   are hashed and joined with those of the benchmark. They have a third of an item's words, four
   to eight, so that a changed word leaves others intact.
2. Where a window matches, item and document are laid side by side and compared word by word. Both
   may fill a slot with different words, but each slot value of the item must stand for one value in the
   document. Two values of the item may well become the same one.
3. A document holds an item if half of the item's runs of eight words are found, in one place or
   several, or if 80% of its words are found in one place.

Windows in which less than half of the words are plain are left out, since lists of names or figures
would all look alike. Items without any other window, and items under eight words, are found as exact copies
but for letter case and punctuation, however short they are. Null texts match nothing; rows without ``doc_id`` or
``item_id`` are left out.

Documents are filtered by a bitmap of the benchmark's hashes before the join. The bitmap has
a fixed size; a larger benchmark makes it less selective, never wrong.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stripeforge.llm.words import (LETTERS_DIGITS, Words, buffer_of, find_words, lists, mixed, slices, window_hashes,
                                   words_within)
from stripeforge.session import materialize, ship_package
from stripeforge.sources.tables import read_table

RUN_WORDS = 8
LEAST_WINDOW = 4
LEAST_RUNS = 0.5
LEAST_WORDS = 0.8
BITMAP_BITS = 24

NUMBER_WORDS = ("one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen "
                "seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand "
                "million billion half").split()
UNIT_WORDS = ("mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces "
              "pound pounds ton tons ml l litre litres liter liters gallon gallons second seconds minute minutes hour "
              "hours day days week weeks month months year years cent cents dollar dollars euro euros percent degree "
              "degrees kmh mph watt watts volt volts metre metres meter meters kilometre kilometres kilometer "
              "kilometers centimetre centimetres centimeter centimeters").split()
_NUMBER, _UNIT, _NAME = mixed(np.uint64([101, 102, 103]))
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_INNER = np.zeros(256, bool)
_INNER[list(b".,:/")] = True


def _hashes_of(words: list[str]) -> np.ndarray:
    return np.sort(find_words(*buffer_of(pa.array([" ".join(words)]))).hashes)


def _one_of(hashes: np.ndarray, listed: np.ndarray) -> np.ndarray:
    return listed[np.minimum(np.searchsorted(listed, hashes), len(listed) - 1)] == hashes


_NUMBERS, _UNITS = _hashes_of(NUMBER_WORDS), _hashes_of(UNIT_WORDS)


def _lower_alike(texts: pa.Array) -> pa.Array:
    """Lower case with the same number of bytes; the few letters that would change length stay."""
    lower = pc.utf8_lower(texts)
    if pc.all(pc.equal(pc.binary_length(lower), pc.binary_length(texts))).as_py() is not False:
        return lower
    alike = lambda c: c.lower() if len(c.lower().encode()) == len(c.encode()) else c
    return pa.array(["".join(map(alike, t)) for t in texts.to_pylist()], pa.string())


def templates(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Words of the texts, and three rows of hashes: the words, their templates, and those with names replaced too."""
    texts = pc.fill_null(texts, "")
    data, offsets = buffer_of(texts)
    lower, _ = buffer_of(_lower_alike(texts))
    within = LETTERS_DIGITS[data]
    if len(data) > 2:  # 3.5, 1,000 and 10:30 are one word
        within[1:-1] |= _INNER[data[1:-1]] & _DIGIT[data[:-2]] & _DIGIT[data[2:]]
    words = words_within(lower, offsets, within)
    kinds = np.stack([words.hashes] * 3)
    if not len(words.hashes):
        return words, kinds
    number = _DIGIT[data[words.starts]] | _one_of(words.hashes, _NUMBERS)
    unit = _one_of(words.hashes, _UNITS) & ~number
    kinds[1:, number], kinds[1:, unit] = _NUMBER, _UNIT
    changed = np.r_[0, np.cumsum(data != lower)]
    capital = changed[np.minimum(words.starts + 2, words.ends)] - changed[words.starts] == 1
    kinds[2, capital & (changed[words.ends] - changed[words.starts] == 1) & ~number & ~unit] = _NAME
    return words, kinds


def _runs(flags: np.ndarray, length: int) -> np.ndarray:
    """How many of every ``length`` consecutive flags are set."""
    sums = np.r_[0, np.cumsum(flags)]
    return sums[length:] - sums[:-length]


def _windows(kinds: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and hashes of windows with enough plain words; of all windows of words as they are for a negative size."""
    if size < 0:
        hashes = window_hashes(kinds[0], -size)
        yield np.arange(len(hashes)), hashes
    elif kinds.shape[1] >= size:
        for row in kinds[1:]:
            at = np.flatnonzero(_runs(row != kinds[0], size) <= size // 2)
            yield at, window_hashes(row, size)[at]


def _marks(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of the bitmap that stand for each hash."""
    return hashes >> np.uint64(64 - BITMAP_BITS), hashes & np.uint64((1 << BITMAP_BITS) - 1)


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (p for b in batches for p in slices(b)):
        words, kinds = templates(part.column("text"))
        rows = []
        for item, a, b in zip(part.column("item").to_pylist(), words.first[:-1], words.first[1:]):
            size = min(RUN_WORDS, max(LEAST_WINDOW, (b - a) // 3))
            found = {(at, h) for w in _windows(kinds[:, a:b], size) for at, h in zip(*(x.tolist() for x in w))}
            if b - a < RUN_WORDS or not found:
                size = -min(RUN_WORDS, b - a)
                found = {(0, int(window_hashes(kinds[0, a:b], -size)[0]))} if size else ()
            rows += [(item, size, at, h) for at, h in found]
        item, size, place, window = zip(*rows) if rows else ((),) * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(item, pa.int64()), pa.array(size, pa.int32()), pa.array(place, pa.int64()),
             pa.array(np.array(window, np.uint64).view(np.int64))], ["item", "size", "item_place", "window"])


def _search(bitmap, sizes: list[int]):
    """Keep documents with windows that are in the bitmap, together with these windows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(np.frombuffer(bitmap.value, np.uint8)).view(bool)
        for part in (p for b in batches for p in slices(b)):
            words, kinds = templates(part.column("text"))
            left, places, windows = words.left(), [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            for size in sizes:
                for at, hashes in _windows(kinds, size):
                    one, two = _marks(hashes)
                    hit = np.flatnonzero(bits[one])
                    hit = hit[bits[two[hit]] & (left[at[hit]] >= abs(size))]
                    places.append(at[hit])
                    windows.append(hashes[hit])
            place, window = np.concatenate(places), np.concatenate(windows)
            order = np.argsort(place, kind="stable")
            place, window = place[order], window[order]
            owner = words.owner()[place]
            counts = np.bincount(owner, minlength=part.num_rows)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text"), lists(place - words.first[owner], counts),
                 lists(window.view(np.int64), counts)], ["doc_id", "text", "places", "windows"]).filter(pa.array(counts > 0))
    return run


def compare(item: np.ndarray, doc: np.ndarray, shifts: list[int]) -> tuple[float, bool] | None:
    """Share of the item that the document holds and whether slots are refilled, or None if it does not hold the item.

    ``item`` and ``doc`` are hashes by :func:`templates`; an item's word ``i`` is compared with the document's
    word ``i + shift``.
    """
    n = item.shape[1]
    usable = _runs(item[2] != item[0], RUN_WORDS) <= RUN_WORDS // 2 if n >= RUN_WORDS else np.zeros(0, bool)
    exact_only = not usable.any() and not any(len(at) for at, _ in _windows(item, LEAST_WINDOW)) or n < RUN_WORDS
    as_is, alike = np.zeros(len(usable), bool), np.zeros(len(usable), bool)
    shares, refills = [0.0], []
    for shift in shifts:
        a, b = max(0, -shift), min(n, doc.shape[1] - shift)
        same, slot = np.zeros(n, bool), np.zeros(n, bool)
        other = doc[:, a + shift:b + shift]
        same[a:b] = item[0, a:b] == other[0]
        if exact_only:
            if same.all():
                return 1.0, False
            continue
        slot[a:b] = ((item[1:, a:b] == other[1:]) & (item[1:, a:b] != item[0, a:b])).any(axis=0)
        values = {(int(item[0, i]), int(doc[0, i + shift])) for i in np.flatnonzero(slot)}
        consistent = len({v for v, _ in values}) == len(values)
        whole = _runs(same, RUN_WORDS) == RUN_WORDS
        filled = (_runs(same | slot, RUN_WORDS) == RUN_WORDS) & usable if consistent else whole & usable
        words = (same | slot).mean() if consistent and (same & ~slot).mean() >= LEAST_WORDS / 2 else same.mean()
        as_is |= whole
        alike |= filled
        if words >= LEAST_WORDS:
            shares.append(float(words))
        if words >= LEAST_WORDS or whole.any() or filled.any():
            refills.append(any(v != w for v, w in values))
    runs = max(as_is.mean(), alike.sum() / max(1, usable.sum())) if len(usable) else 0.0
    share = max(*shares, float(runs) if runs >= LEAST_RUNS else 0.0)
    return (share, all(refills)) if share else None


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (p for b in batches for p in slices(b)):
        words, kinds = templates(part.column("text"))
        items = part.column("items").flatten()
        field = lambda name: pc.struct_field(items, name)
        own, own_kinds = templates(field("item_text"))
        owner = np.repeat(np.arange(part.num_rows), np.asarray(pc.list_value_length(part.column("items"))))
        doc_ids, rows = part.column("doc_id").to_pylist(), []
        for k, (i, item, shifts) in enumerate(zip(owner, field("item_id").to_pylist(), field("shifts").to_pylist())):
            held = compare(own_kinds[:, own.first[k]:own.first[k + 1]], kinds[:, words.first[i]:words.first[i + 1]], shifts)
            if held:
                rows.append({"doc_id": doc_ids[i], "item_id": item, "covered": held[0], "refilled": held[1]})
        yield pa.RecordBatch.from_pylist(rows, pa.schema(
            [("doc_id", pa.int64()), ("item_id", pa.int64()), ("covered", pa.float64()), ("refilled", pa.bool_())]))


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, item_id, covered, refilled``: each benchmark item that a document holds.

    ``covered`` is the share of the item that is found; ``refilled`` tells whether some
    slot holds another value than in the item.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = (items.where("item_id IS NOT NULL AND text IS NOT NULL")
             .select(F.col("item_id").cast("long").alias("item_id"), F.col("text").alias("item_text")).distinct()
             .withColumn("item", F.xxhash64("item_id", "item_text")))
    known = materialize(texts.select("item", F.col("item_text").alias("text")).mapInArrow(
        _item_windows, "item long, size int, item_place long, window long"), "benchmark-windows")
    marks = np.zeros(1 << BITMAP_BITS, bool)
    top = F.shiftrightunsigned("window", 64 - BITMAP_BITS)
    low = F.col("window").bitwiseAND((1 << BITMAP_BITS) - 1)
    marks[np.asarray(known.select(F.explode(F.array(top, low)).alias("mark")).distinct().toArrow().column("mark"))] = True
    bitmap = spark.sparkContext.broadcast(np.packbits(marks).tobytes())
    sizes = sorted(r["size"] for r in known.select("size").distinct().collect())

    hits = materialize(
        docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .mapInArrow(_search(bitmap, sizes), "doc_id long, text string, places array<long>, windows array<long>")
        .withColumn("doc", F.xxhash64("doc_id", "text")), "benchmark-hits")
    places = hits.select("doc", F.explode(F.arrays_zip("places", "windows")).alias("hit")).select(
        "doc", F.col("hit.places").alias("place"), F.col("hit.windows").alias("window"))
    near = (places.join(known, "window").groupBy("doc", "item")
            .agg(F.collect_set(F.col("place") - F.col("item_place")).alias("shifts")).join(texts, "item")
            .groupBy("doc").agg(F.collect_list(F.struct("item_id", "item_text", "shifts")).alias("items")))
    return (hits.select("doc", "doc_id", "text").dropDuplicates(["doc"]).join(near, "doc").select("doc_id", "text", "items")
            .mapInArrow(_compare, "doc_id long, item_id long, covered double, refilled boolean")
            .groupBy("doc_id", "item_id").agg(F.max("covered").alias("covered"), F.min("refilled").alias("refilled")))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; columns stay as they are."""
    held = find_items(docs, items).select(F.col("doc_id").alias("_held")).distinct()
    return docs.join(held, docs["doc_id"].cast("long") == held["_held"], "left_anti")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items held by each document."""
    return find_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
