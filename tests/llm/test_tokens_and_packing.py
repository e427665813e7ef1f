import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from stripeforge.llm import packing
from stripeforge.llm.packing import best_fit, pack_documents
from stripeforge.llm.tokens import ByteLevelBpe, count_tokens, tokenizer_path
from stripeforge.llm.words import buffer_of

ODD = ["", " ", "  a", "a  b", "a \n b", "\n\n\nx", "don't we'll they're I've it's'", "''s 's '", " 's x'rest 'lly",
       "12,5km ½ ٣", "ñandú ÀÉ 日本語 テスト", "🙂🙂 ok!!", "tabs\t\tand nbsp    x", "a<|endoftext|>b <|endoftext|>",
       "<|endoftext|>", "x" * 3000, "…“quoted”—", "é combined", "   ", "trailing   ", "'", "a'", "v'v'ev've"]


@pytest.fixture(scope="module")
def bpe():
    return ByteLevelBpe(tokenizer_path())


def made_texts(n):
    rng = random.Random(9)
    letters = "aaeinorst'  \n.,!1 2éñ日<|"
    return ODD + ["".join(rng.choice(letters) for _ in range(rng.randrange(40))) for _ in range(n)]


def encode(bpe, text):
    return bpe.library.encode(text, add_special_tokens=False).ids


def test_ids_equal_the_library(bpe):
    texts = made_texts(3000)
    ids, counts = bpe.ids(pa.array(texts))
    assert [p.tolist() for p in np.split(ids, np.cumsum(counts)[:-1])] == [encode(bpe, t) for t in texts]


def test_counts_of_every_prefix_equal_the_library(bpe):
    for text in made_texts(400):
        got = bpe.text_counts(text) if text else []
        ends = np.cumsum([len(c.encode()) for c in text])
        assert [got[e - 1] for e in ends] == [len(encode(bpe, text[:k + 1])) for k in range(len(text))], text
    data, offsets = buffer_of(pa.array(["one two", None, "three"]))
    assert bpe.counts(data, offsets)[[6, 11]].tolist() == [2, 1]


def test_text_of_many_records(bpe):
    text = "one record <|endoftext|>" * 3000 + "the last"  # made up for this test
    counts = bpe.text_counts(text)
    assert len(counts) == len(text) and counts[-1] == len(encode(bpe, text))


def test_token_table(spark, bpe):
    texts = [*ODD, None, "many words " * 900]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    for r in count_tokens(docs, tokenizer_path(), limit=50).collect():
        text = texts[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(encode(bpe, text)))
        fitting = text.encode()[:r.fitting_bytes].decode()
        assert len(encode(bpe, fitting)) <= 50
        assert fitting == text or len(encode(bpe, text[:len(fitting) + 1])) > 50
    assert count_tokens(docs.limit(0), tokenizer_path()).count() == 0


def test_best_fit():
    assert sorted(map(sorted, best_fit([5, 5, 6, 4, 10, 3], 10))) == [[0, 1], [2, 3], [4], [5]]


def test_packing_is_whole_and_tight(spark, bpe, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_IN_TASK", 300)
    rng = random.Random(2)
    texts = ["word " * int(rng.lognormvariate(4, 1.2)) for _ in range(1500)] + [None, "", "a b " * 6000, "long " * 2047]
    docs = spark.createDataFrame([(i % 1503, t, 3) for i, t in enumerate(texts)], "doc_id long, text string, piece int")
    rows = pack_documents(docs, tokenizer_path()).collect()
    sequences, pieces = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append(r)
    for placed in sequences.values():
        placed.sort()
        assert [o for o, _ in placed] == [0, *np.cumsum([n for _, n in placed])[:-1]]
        assert sum(n for _, n in placed) <= 2048
    for i, text in enumerate(texts[1:1503], 1):
        ids = np.array(encode(bpe, text or "") + [0], "<u4")
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]]
        assert all(r.length == 2048 for r in own[1:]) and sum(r.length for r in own) == len(ids)
        assert all(zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32 for r in own)
    assert len(sequences) <= 1.01 * sum(r.length for r in rows) / 2048 + 1
    assert pack_documents(docs.limit(0), tokenizer_path()).count() == 0
