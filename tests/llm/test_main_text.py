import itertools

import numpy as np

from stripeforge.llm.labelled_pages import labelled_pages
from stripeforge.llm.main_text import Forest, Page, extract_main_text, trained_model

PAGE = """<html><head><title>T</title><style>p{}</style></head><body><div class="site-header"><h1>Blog</h1></div>
<nav><ul><li><a href="/">Home</a><li><a href="/a">About</a></ul></nav><div id="cookie-notice"><p>We use cookies.</p></div>
<div class="entry-content"><h2>A title</h2><p>First &amp; foremost
   text.<p>One <b>bold</b> word<br>and a <a href="/x">link</a>.<script>var x = "</p>";</script>
<div class="ad-slot">Buy now</div><ul><li>one</li><li>two</li></ul></div>
<section class="comments"><h3>2 comments</h3><div class="comment"><p>I do not agree.</p></div></section>
<form><label>Mail</label><input></form><footer><p>&copy; someone</p></footer></body></html>"""


def test_pages_of_known_text(spark):
    pages = spark.createDataFrame(
        [(1, "u", PAGE, 1), (2, None, None, 1), (3, "u", "", 1), (None, "u", "<p>Just this.<p>&lt;And&gt; this.", 1),
         (5, "u", "<div>" * 3000 + "deep" + "<p>" * 50, 1), (6, "u", "<article><p>" + "word " * 200000 + "</p></article>", 1),
         (7, "u", "<nav><a href=x>menu</a></nav>", 1), (8, "u", '<a href="x <p>broken', 1)],
        "page_id long, url string, html string, text int")
    got = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert got[1] == "A title\nFirst & foremost text.\nOne bold word and a link.\none\ntwo"
    assert got[2] == got[3] == got[7] == "" and got[None] == "Just this.\n<And> this."
    assert got[5] == "deep" and len(got[6]) == 999_999 and 8 in got
    assert extract_main_text(pages.limit(0)).count() == 0


def test_end_tags_that_may_be_left_out():
    """Heads without an end tag, and drawings that were never closed."""
    article = "<article><h2>A title</h2><p>Some words of text.</p><p>And some more of them.</p></article>"
    expected = "A title\nSome words of text.\nAnd some more of them."
    pages = [f"<html><head><title>T</title><meta charset=utf-8>{article}", f"<head><title>T</title><style>p{{}}</style><body>{article}</body>",
             f"<body><svg><path d='M0'/><text>no</text>{article}</body>", f"<svg><g><title>no</title></g></svg>{article}",
             f"<head><script>var a = '<p>';</script>{article}"]
    assert trained_model().extract(pages) == [expected] * len(pages)
    assert trained_model().extract(["<head><title>T</title>Just words."]) == ["Just words."]


def test_held_out_pages():
    model, right, total = trained_model(), 0, 0
    for html, kept in labelled_pages(200, seed=77):
        page = Page(html)
        main = model.probabilities(Forest([page])) > 0.5
        right += sum(main[node] == (k in kept) for k, (node, _) in enumerate(page.blocks))
        total += len(page.blocks)
    assert right / total > 0.96


def test_messages_give_the_marginals_of_all_labellings():
    model = trained_model()
    page = Page("<div class=ad><p>x</p></div><div><h2>y</h2><ul><li>z</li><li><a href=q>w</a></li></ul></div>")
    forest = Forest([page])
    own, n = model._own_evidence(forest), len(page.parents)
    total, main = 0.0, np.zeros(n)
    for labels in itertools.product((0, 1), repeat=n):
        score = sum(own[i] for i in range(n) if labels[i])
        score += sum(model.ties[forest.leaf[i], labels[p], labels[i]] for i, p in enumerate(page.parents) if i)
        total += np.exp(score)
        main += np.exp(score) * np.array(labels)
    assert np.allclose(model.probabilities(forest), main / total)
