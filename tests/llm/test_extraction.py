"""Tests for main-text extraction on synthetic page layouts, and for its minimum cut against a brute-force reference."""

import html
import re
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from plantbook.llm import queries
from plantbook.llm.extraction import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_weights,
    label_blocks,
    extract_page_text,
)
from tests.llm.support import pages, prose
from tests.support import values

TITLE = "A day at the mill"
PARAGRAPHS = [prose(1, 70), "Quite so.", prose(2, 50), "Next", prose(3, 60)]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">{prose(i, 2)}</a>' for i in range(6))
    + "</ul>"
)
BOILERPLATE = f"<p>{prose(4, 40)}.</p>"
HTML_FRAGMENTS = "< > </ <p> </p> <a href> <h1> <article> <main> <nav> <li> <br> <!-- &# 9 ' = x".split()

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article><header><h1>{TITLE}</h1></header>
        {BODY}<footer>Filed under mills</footer></article><section id="comments"><article>{BOILERPLATE * 9}</article>
        </section></main><aside>{BOILERPLATE}</aside><footer>{BOILERPLATE}</footer>""",
    "named divs": f"""<div id="cookieNotice">{BOILERPLATE}</div><div class="page has-sidebar">
        <div class="menu">{LINKS}</div>
        <div class="post"><div class="post-header"><h1>{TITLE}</h1></div>{BODY}</div><div class="comment-list">
        {BOILERPLATE * 3}</div><div class="sidebar">{BOILERPLATE}</div></div><div class="footer">{BOILERPLATE}</div>""",
    "opaque divs": f"""<div class="x1">{LINKS}</div><div class="x2"><div class="x3"><h1>{TITLE}</h1>{BODY}</div>
        <div class="x4"><h3>More</h3>{LINKS}</div></div><div class="x5">We use cookies here.</div>""",
    "table": f"""<table><tr><td>{LINKS}<td><h1>{TITLE}</h1>{"<br><br>".join(PARAGRAPHS)}<td><a href="/buy">Buy now</a>
        <tr><td>&copy; 2020 The mill</table>""",
    "wrapped in a form": f"""<form><nav>{LINKS}</nav><div><h1>{TITLE}</h1>{BODY}</div><footer>Bye</footer></form>""",
    "interrupted": f"""<article><h1>{TITLE}</h1>{BODY.replace("<p>Next", f'<div class="ad">{BOILERPLATE}</div><p>Next')}
        <form><label>Your address</label><input><button>Join</button></form>{LINKS}</article>""",
    "headline apart": f"""<nav>{LINKS}</nav><main><h1>{TITLE}</h1><article>{BODY}</article></main>""",
    "unnamed comments": f"""<div class="x1">{LINKS}</div><div class="x2"><h1>{TITLE}</h1><div class="x3">{BODY}</div>
        <div class="x4">{f'<div class="x5"><a href="/ada">Ada</a>{BOILERPLATE}</div>' * 15}</div></div>""",
    "site name as headline": f"""<div><h1>Site</h1>{LINKS}</div><div><div><h2>{TITLE}</h2>{BODY}</div>
        <div><h3>About</h3>{LINKS}{BOILERPLATE}</div></div><div>{BOILERPLATE}</div>""",
    "sections": f"""<div>{LINKS}</div><div><h1>{TITLE}</h1><section>{BODY.replace("<p>Next", "</section><section>Next")}
        </section></div><div>{BOILERPLATE}</div>""",
    "teasers": f"""<article><h1>{TITLE}</h1>{BODY}</article><div><article><p>{prose(5, 12)}</p></article></div>""",
}


@pytest.fixture(scope="module", params=["prior", "fitted"])
def weights(request, spark, sample_folder):
    if request.param == "prior":
        return PRIOR_WEIGHTS
    fitted_weights = fit_block_weights(
        queries.read_table(spark, sample_folder("sf0.01"), "pages")
    )
    assert fitted_weights != PRIOR_WEIGHTS
    return fitted_weights


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(weights, layout):
    page = f"<!DOCTYPE html><html><head><title>{TITLE}</title></head><body>{LAYOUTS[layout]}</body></html>"
    assert extract_page_text(page, weights).split("\n") == [TITLE, *PARAGRAPHS]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p> a \n\t b&nbsp;&amp;&#x20AC;&eacute;&amp;lt; </p>", "a b &€é&lt;"),
        (
            "<p>un<b>bro</b>ken, <a href='x>y'>linked</a> words<br>go on",
            "unbroken, linked words go on",
        ),
        (
            '<p>a<script>let end = "</p>";</script><style>p {}</style><!-- <p>no --> b',
            "a b",
        ),
        (
            "<p>1 < 2 <span hidden>no</span>> 0<div style='display: none'>no</div>",
            "1 < 2 > 0",
        ),
        ("<p>a<h2 id=related-work>Related work</h2><p>b", "a\nRelated work\nb"),
        (
            "<P><B>one<P>two</span></P><ul><li>three<li>four</ul>five<p cut='short",
            "one\ntwo\nthree\nfour\nfive",
        ),
        ("<p>a<p hidden>no<p>b<ul><li hidden>no<li>c</ul>", "a\nb\nc"),
        (
            "<p>a <button><div>no</div></button><span hidden><div>no</div></span>b",
            "a b",
        ),
        (
            "<p>a<script src=/js/>no()</script><div class=ad data-to=/shop/>Buy now.</div><p>b",
            "a\nb",
        ),
        ("<p>a<script src='x.js'/> b", "a b"),
        (
            "<p>a<script><!-- write('<script>x</script>'); no() --></script> b<script><!-- no()</script> c",
            "a b c",
        ),
        ("<p>a</p>b</p>c<h2 hidden>no</h3><p>d", "a\nb\nc\nd"),
        (
            "<p>a <span class=ad>Buy now</span> b <code><span class=comment># c</span></code>",
            "a b # c",
        ),
    ],
)
def test_strips_markup_and_normalises_text(markup, text):
    assert extract_page_text(f"<article>{markup}") == text


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_html(fragments):
    text = extract_page_text("".join(fragments))
    assert all(line == " ".join(line.split()) for line in text.split("\n"))


@given(st.data())
def test_min_cut_minimises_labelling_cost(data):
    log_odds = data.draw(st.lists(st.integers(-9, 9), min_size=1, max_size=7))
    block_indices = st.integers(0, len(log_odds) - 1)
    edges = data.draw(
        st.lists(
            st.tuples(block_indices, block_indices, st.integers(0, 6)), max_size=12
        )
    )

    def compute_cost(is_content) -> int:
        unary_cost = sum(
            abs(score)
            for score, label in zip(log_odds, is_content)
            if (score > 0) != label
        )
        return unary_cost + sum(
            weight for src, dst, weight in edges if is_content[src] != is_content[dst]
        )

    content_blocks = label_blocks(log_odds, edges)
    min_cost = min(map(compute_cost, product([False, True], repeat=len(log_odds))))
    assert compute_cost([i in content_blocks for i in range(len(log_odds))]) == min_cost


def test_extracts_exact_article_text_from_sample_pages(spark, sample_folder):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", page.partition("<article>")[2].partition("</article>")[0]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    folder = sample_folder("sf0.1")
    rows = values(queries.read_table(spark, folder, "pages"), "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in rows
    ]
    assert values(queries.page_texts(spark, folder)) == expected


def test_handles_edge_case_pages(spark):
    nested_html = "<div>" * 20_000 + "Deep down."
    long_html = "<article>" + "<p>Again.<div class=ad>Buy</div>" * 20_000
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", nested_html),
        (4, "u", long_html),
        (None, "u", "Bare"),
        (None, "u", "Bare"),
    ]
    pages_df = pages(spark, [*rows, (5, "u", f"<nav>{LINKS}</nav>")])
    expected = [
        (1, ""),
        (2, ""),
        (3, "Deep down."),
        (4, "\n".join(["Again."] * 20_000)),
        (5, ""),
        *[(None, "Bare")] * 2,
    ]
    assert (
        values(
            extract_main_text(pages_df, fit_block_weights(pages_df)), "page_id", "text"
        )
        == expected
    )
    assert fit_block_weights(pages(spark, [])) == PRIOR_WEIGHTS
    assert extract_main_text(pages(spark, [])).count() == 0
