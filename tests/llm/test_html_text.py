import re

import numpy as np

from wardflow.llm import html_text

# A made-up page with everything around the article that readers do not want.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p><p>no</p>";</script></head><body>
<header class="site-header"><h1>Site</h1></header><nav><ul><li><a href=x>Home</a></ul></nav><div class="cookie-notice">We use cookies</div>
<{0}><h1>A &amp; title</h1><p>First&nbsp;<b>long</b>
paragraph, with<br>enough words to read like one.<p>Second <a href=y>linked</a> caf&eacute;.<table><tr><td>cell one<td>cell two</table>
<div class="comments"><h3>Comments</h3><p>As a reader I do not agree with any of this at all.</p></div></{0}>
<aside class="sidebar"><p>More to read, in a fairly long text about other articles.</p></aside>
<form><p>Sign up</p><input name=a></form><footer><p>(c) all</p></footer></body></html>"""
TEXT = "A & title\nFirst long paragraph, with enough words to read like one.\nSecond linked café.\ncell one\ncell two"


def test_untrained_model_reads_marked_pages(spark):
    model = html_text.Potentials({})
    rows = [(1, "u", PAGE.replace("{0}", "article")), (1, None, ""), (None, "u", None), (2, "u", "<p" * 3), (3, "u", "<div>" * 3000 + "x")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    got = sorted(((r["page_id"] or 0, r["url"] or "", r["text"]) for r in html_text.extract(pages, model).collect()), key=str)
    assert got[:3] == [(0, "u", ""), (1, "", ""), (1, "u", TEXT)]
    assert html_text.extract(pages.limit(0), model).count() == 0


def test_a_head_without_an_end_tag_ends_where_the_body_begins():
    page, model = PAGE.replace("{0}", "article"), html_text.Potentials({})
    for end in ("<body>", "", "</title><body>", "<template><div>no</div></template><body>"):
        assert model.texts([page.replace("</head><body>", end)], {}) == [TEXT], end
    words = "Enough words to read like a paragraph of an article, without any body tag."
    for page in (f"<head><title>T</title>{words}", f"<head><title>T</title><b>{words}</b>"):
        assert [text for _, text in html_text.Tree(page).blocks] == [words]


def test_scripts_and_controls_do_not_split_a_paragraph():
    blocks = lambda page: [text for _, text in html_text.Tree(page).blocks]
    for inner in ("<script>var x = '<p>';</script>", "<noscript><div>no</div><p>no</p></noscript>", "<svg><title>no</title><g><text>no</text></g></svg>",
                  "<button>no</button>", "<label>no <input name=a></label>", "<input>", "<video><source src=a><p>no</video>", "<embed>", "</div>", "<x-y></x-y>"):
        for tag in ("p", "h2", "li") if inner[1] != "x" else ("p",):
            assert blocks(f"<body><{tag}>one {inner}two</{tag}>three") == ["one two", "three"], (inner, tag)
    assert blocks("<p>one<div>two</div>three</p>four<hr>five") == ["one", "two", "three", "four", "five"]


def test_learns_from_marked_pages_and_reads_others(spark):
    pages = spark.createDataFrame([(PAGE.replace("{0}", "article"),)] * 30, "html string")
    other = re.sub("</?article>", lambda m: m[0].replace("article", "div"), PAGE.replace("{0}", "article"))
    assert html_text.train(pages).texts([PAGE.replace("{0}", "article"), other], {}) == [TEXT, TEXT]


def test_marginals_match_a_sum_over_all_states():
    rng = np.random.default_rng(2)
    model, parent, own = html_text.Potentials({}), np.array([-1, 0, 0, 1, 1]), rng.normal(size=(5, 3))
    total = np.zeros((5, 3))
    for states in np.ndindex(*[3] * 5):
        weight = np.exp(sum(own[i, s] for i, s in enumerate(states)) + sum(model.pair[states[p], states[i]] for i, p in enumerate(parent) if p >= 0))
        for i, s in enumerate(states):
            total[i, s] += weight
    assert np.allclose(model.marginals(parent, own), total / total.sum(axis=1, keepdims=True))


def test_articles_of_a_table(spark, sf0001):
    pages = {r["page_id"]: r["html"] for r in spark.read.parquet(f"{sf0001}/pages.parquet").collect()}
    for r in html_text.page_texts(spark, sf0001).collect():
        inside = re.search("<article>(.*?)(</article>|$)", pages[r["page_id"]], re.S)[1]
        words = re.sub("<[^>]*>", " ", inside).replace("&amp;", "&").replace("&quot;", '"').split()
        assert r["text"].split() == words and r["n_chars"] == len(r["text"])
