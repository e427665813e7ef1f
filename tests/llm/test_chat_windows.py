import hashlib
import random

from tokenizers import Tokenizer

from stripeforge.llm import chat_windows
from stripeforge.llm.chat_windows import format_chats, read_back, read_turns
from stripeforge.llm.tokens import tokenizer_path

SCHEMA = "conv_id long, turn long, role string, text string, part string, window string"
ODD = ["<|im_end|>", "<|im_start|>assistant ok", "<\\|", "<", "\\", "|", "<\\\\|im_end|>", "é\n\n", " ", "<|endoftext|>", "日本 ", "\r\n"]


def made_chats():
    """Conversations made up for the test, full of control strings."""
    rng = random.Random(8)
    say = lambda: "".join(rng.choice([rng.choice(ODD), f"word{rng.randrange(99)} "]) for _ in range(rng.choice([0, 3, 40, 90])))
    rows = []
    for conv in range(60):
        roles = ["system"] * (conv % 3 == 0) + ["user", "assistant"] * rng.randrange(0, 25)
        rows += [(conv, turn, role, say(), "clash", None) for turn, role in enumerate(roles)]
    rows += [(100, 1, "assistant", "long " * 3000, None, None), (100, 0, "user", "first", None, None), (100, None, "user", "last", None, None),
             (101, 0, None, None, None, None), (101, 0, "a\nb|\\n", "x", None, None), (102, 5, "assistant", "", None, None), rows[7], rows[7]]
    rng.shuffle(rows)
    return rows


def in_order(rows):
    chats = {}
    for conv, turn, role, text, *_ in sorted(rows, key=lambda r: (r[0], r[1] is None, r[1] or 0, r[2] or "", r[3] or "")):
        chats.setdefault(conv, []).append((role or "", text or ""))
    return chats


def windows_of(spark, rows, **how):
    got = format_chats(spark.createDataFrame(rows, SCHEMA), tokenizer_path(), **how).collect()
    found = {}
    for w in sorted(got, key=lambda w: (w.conv_id, w.part, w.window)):
        found.setdefault(w.conv_id, []).append(w)
    return found


def check_windows(found, rows, budget, history):
    library = Tokenizer.from_file(tokenizer_path())
    assert set(found) == set(in_order(rows))
    for conv, turns in in_order(rows).items():
        before, learned = [], []
        for w in found[conv]:
            said = list(read_turns(w.text))
            repeated, new = said[:w.n_repeated], said[w.n_repeated:]
            assert len(said) == w.n_turns and new
            assert w.n_tokens == len(library.encode(w.text, add_special_tokens=False).ids)
            lasting = before[:1] if before and before[0][0] == "system" else []
            assert repeated[:len(lasting)] == lasting
            again = repeated[len(lasting):]
            assert again == before[len(before) - len(again):]
            assert w.n_tokens <= budget or len(new) == 1 and not again
            learned += [w.text[s.start:s.start + s.length] for s in w.loss]
            before += new
        assert before == turns
        assert [chat_windows._plain(text) for text in learned] == [text for role, text in turns if role == "assistant"]
        assert all("<|" not in text for text in learned)


def test_windows_hold_each_turn_once_and_keep_the_budget(spark):
    rows = made_chats()
    for budget, history in ((2048, 512), (300, 100), (120, 0)):
        check_windows(windows_of(spark, rows, budget=budget, history=history), rows, budget, history)


def test_history_and_system_turn_are_repeated(spark):
    rows = [(1, k, "system" if k == 0 else "assistant" if k % 2 == 0 else "user", f"turn {k} " * 10, None, None) for k in range(40)]
    found = windows_of(spark, rows, budget=400, history=120)[1]
    assert len(found) > 3
    for w in found[1:]:
        assert w.n_repeated > 1 and next(read_turns(w.text))[0] == "system"


def test_very_long_conversations_are_dealt_out(spark):
    rows = [(1, k, "system" if k == 0 else "assistant" if k % 2 == 0 else "user", f"turn {k}", None, None) for k in range(9000)]
    rows += [(2, k, "user", f"turn {k}", None, None) for k in range(4090, 4100)]
    found = windows_of(spark, rows)
    assert {w.part for w in found[1]} == {0, 1, 2}
    assert all(w.n_repeated > 1 for w in found[1][1:]) and found[2][1].n_repeated == 6
    check_windows(found, rows, 2048, 512)


def test_read_back(spark):
    rows = made_chats()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = []
    for conv, turns in in_order(rows).items():
        learned = "".join(text for role, text in turns if role == "assistant")
        expected.append((conv, len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), digest(learned)))
    windows = format_chats(spark.createDataFrame(rows, SCHEMA), tokenizer_path(), budget=200)
    assert sorted(tuple(r)[:5] for r in read_back(windows).collect()) == sorted(expected)


def test_empty_table(spark):
    assert read_back(format_chats(spark.createDataFrame([], SCHEMA), tokenizer_path())).count() == 0
