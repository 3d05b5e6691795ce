"""Main-text extraction on made-up pages."""

from __future__ import annotations

import random

import pytest

from tablewright.llm import html_text

PROSE = "The river rose, and the town waited. Nobody spoke of it; everybody knew."


def page(n, start="<article>", end="</article>"):
    """A made-up page whose surroundings change with ``n``."""
    rng = random.Random(n)
    links = "".join(f'<li><a href="/{i}">Topic {i}</a></li>' for i in range(rng.randrange(3, 9)))
    body = "".join(f"<p>{PROSE} Part {i} &amp; more.\n  It went <b>on</b>&nbsp;and on.</p>" for i in range(rng.randrange(2, 7)))
    return (f"<html><head><title>t</title><style>p{{}}</style><script>var a='</p>';</script></head><body><nav><ul>{links}</ul></nav>"
            f'<div class="ad">Buy now {n}</div>{start}<h1>Head {n}</h1>{body}{end}<div class="comments"><p>First!</p></div>'
            f"<form><label>Mail</label><input></form><footer>&copy; site</footer></body></html>")


@pytest.fixture(scope="module")
def trees(spark):
    frame = spark.createDataFrame([(i, page(i)) for i in range(60)], "page_id long, html string")
    return html_text.fit_trees(frame)


@pytest.mark.parametrize("start,end", [("<article>", "</article>"), ("<main><div>", "</div></main>"), ('<div class="post">', "</div>")])
def test_article_without_surroundings(trees, start, end):
    lines = html_text.main_text(page(200, start, end), trees).split("\n")
    assert lines[0] == "Head 200" and len(lines) > 2
    assert lines[1] == f"{PROSE} Part 0 & more. It went on and on."
    assert not any(w in " ".join(lines) for w in ("Topic", "Buy", "First!", "Mail", "site", "var a"))


ARTICLE_HTML = ('<h1>A title</h1><p>First, a sentence.</p><p><a href="/x">A paragraph that is one link</a></p><ul><li>One item</li>'
                '<li><a href="/y">Two</a></li></ul><table><tr><td>cell a</td><td>cell b</td></tr></table><blockquote>Said.</blockquote><p>Last &lt;one&gt;.</p>')
ARTICLE_LINES = ["A title", "First, a sentence.", "A paragraph that is one link", "One item", "Two", "cell a", "cell b", "Said.", "Last <one>."]


@pytest.mark.parametrize("before,after", [
    ("<article>", "</article><footer><p>All rights reserved, of course. Really.</p></footer>"),
    ("<article>", "</article><aside><p>Read this as well, please. It is good.</p></aside>"),
    ("<article>", '</article><div class="footer"><p>Imprint, terms. And more.</p></div>'),
    ("<article>", '</article><div class="comments"><p>I agree, wholly. Nice one.</p><p>So do I.</p></div>'),
    ("<article>", '</article><section id="comments"><ol><li><p>First! Good, very good.</p></li></ol></section>'),
    ('<div class="sidebar"><p>About us: we write, and you read.</p></div><main>', "</main>"),
    ('<header><p>The daily paper, since 1900.</p></header><article><header class="entry-header">', "</header></article>"),
    ('<div class="page has-sidebar"><nav><p>Home, news, sport.</p></nav><article>', '<div class="share"><p>Tell a friend, or two.</p></div></article></div>'),
    ('<div class="cookie-notice"><p>We use cookies, as all do. Fine?</p></div><div class="post">', '</div><div class="related"><p>More, and more. Of it.</p></div>'),
    ('<div class="ad"><p>Buy one, get one. Now.</p></div><article><div class="story-body">', "</div></article>"),
    ('<table class="layout"><tr><td class="menu"><p>Home. News.</p></td><td><article>', "</article></td></tr></table>"),
    ('<div id="newsletter"><p>Sign up, it is free.</p></div><main><article>', '</article><div class="respond"><p>Leave a reply, please.</p></div></main>')])
def test_other_layouts_give_exactly_the_article(trees, before, after):
    html = f"<html><body class='single-post'>{before}{ARTICLE_HTML}{after}</body></html>"
    assert html_text.main_text(html, trees).split("\n") == ARTICLE_LINES


def test_kept_elements_have_kept_parents(trees):
    rng = random.Random(4)
    for n in range(20):
        nodes = html_text.parse_page(page(n))
        kept = html_text.decode(nodes, html_text.np.array([rng.uniform(-3, 3) for _ in nodes]))
        assert all(kept[node.parent] for node, keep in zip(nodes, kept) if keep and node.parent >= 0)


def test_odd_pages(spark, trees):
    odd = [(1, None), (2, ""), (3, "   "), (4, "just text & more"), (5, "<p>" * 3000 + "deep"), (5, "<p>" * 3000 + "deep"),
           (6, "<div>" * 2000 + "nested"), (7, "</p></div>&bogus;&#0;"), (None, "<article><p>a<p>b</article>"), (8, "<![bad[ x"), (9, "<!-- open")]
    frame = spark.createDataFrame(odd, "page_id long, html string").selectExpr("*", "'u' AS url", "1 AS id", "'x' AS text")
    rows = html_text.extract_text(frame, trees).collect()
    assert len(rows) == len(odd) and all(r.n_chars == len(r.text) for r in rows)
    assert {r.page_id: r.text for r in rows}[None] == "a\nb" and all(r.text == "" for r in rows if r.page_id in (1, 2, 3))
    assert html_text.extract_text(frame.limit(0)).count() == 0
