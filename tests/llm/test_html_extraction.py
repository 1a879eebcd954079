"""Test main-text extraction on synthetic sites with known article text."""

import html
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slotcast.llm import html_extraction, queries
from slotcast.llm.dom import Page
from slotcast.llm.html_extraction import (
    MIN_IMPORTANCE,
    extract_main_text,
    build_site_style_trees,
)
from slotcast.llm.joins import BROADCAST_KEYS
from slotcast.llm.page_pruning import extract_article_text
from tests.llm.made_up import PAGES_SCHEMA, generate_text, read_sample_rows
from tests.support import assert_same_rows

MENU_HTML = (
    "<ul>"
    + "".join(
        f"<li><a href='/{name}'>{name}</a>" for name in ["Home", "News", "About us"]
    )
    + "</ul>"
)
LEGAL_BOILERPLATE = generate_text(60, -1)
LAYOUTS = {
    "semantic": """<header><h1>The Site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}</h1></header>
        {first}<aside>{advert}</aside>{rest}<footer>Filed under {advert}</footer></article>
        <section id="comments"><article><p>{comment}</p></article></section></main><footer>{legal}</footer>""",
    "named": """<form><div class="wrap has-sidebar"><div id="topNav">{menu}</div><div class="cookie-bar">{legal}</div>
        <div class="post post-{n}"><h1>{title}</h1><div class="body">{first}<div class="ad-slot">{comment}</div>{rest}
        </div></div><div class="sidebar"><p>{advert}</div><div class="comment"><p>{comment}</div></div></form>""",
    "nameless": """<div><div><h1>The Site</h1>{menu}</div><div><p>{legal}</p></div><div><h1>{title}</h1>{first}
        <div class="x1">Join our list and never miss a story.</div><div class="x2 y">{advert}</div>{rest}</div>
        <div><div><p>{comment}</p></div><div><p>{comment} too</p></div></div><div>{legal}</div></div>""",
    "inline": """<div>{legal}</div><div><h1>{title}</h1>{first}{rest}<div><h3>Have your say</h3>
        <p>{comment}</p><p>{comment} too</p><p>{comment} again</p></div></div>""",
    "table": """<table><tr><td colspan=2>Welcome to the site<tr><td>{menu}<td><h2>{title}</h2>{first}{rest}
        <h3>2 Comments</h3><p>{comment}<tr><td colspan=2>{legal}</table>""",
}


def make_site_page(layout: str, n: int) -> tuple[str, str]:
    """Return a page's HTML and expected main text. Some articles share a closing line that is not boilerplate."""
    title = generate_text(5, n)
    paragraphs = [generate_text(8 + 9 * k, 100 * n + k) for k in range(2 + n % 4)] + [
        "The end."
    ] * (n % 2)
    first, *rest = [f"<p>{paragraph}</p>" for paragraph in paragraphs]
    template_vars = {
        "advert": generate_text(12, -2 - n % 3),
        "comment": generate_text(15, 9000 + n),
        "menu": MENU_HTML,
        "legal": LEGAL_BOILERPLATE,
        "n": n,
    }
    return LAYOUTS[layout].format(
        title=title, first=first, rest="".join(rest), **template_vars
    ), "\n\n".join([title, *paragraphs])


def extract_single_page(source: str) -> str:
    return extract_article_text(Page(source), {}, MIN_IMPORTANCE)


def test_extracts_articles_from_every_layout_despite_duplicate_pages(table):
    page_numbers = [*range(1, 21), *[1] * 60]
    pages = [
        (f"https://{layout}.test/{k}", *make_site_page(layout, n))
        for layout in LAYOUTS
        for k, n in enumerate(page_numbers)
    ]
    result_df = extract_main_text(
        table(
            [(page_id, url, source) for page_id, (url, source, _) in enumerate(pages)],
            PAGES_SCHEMA,
        )
    )
    assert_same_rows(
        result_df.collect(),
        [(page_id, url, text) for page_id, (url, _, text) in enumerate(pages)],
    )


@pytest.mark.parametrize("broadcast_keys", [BROADCAST_KEYS, 0])
def test_removes_boilerplate_from_small_sections_of_large_host(
    table, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(html_extraction, "BROADCAST_KEYS", broadcast_keys)
    layouts = ["nameless"] * 20 + ["inline"] * 20 + ["semantic"] * 2100
    pages = [
        (n, f"https://large.test/{n}", *make_site_page(layout, n))
        for n, layout in enumerate(layouts, 1)
    ]
    result_df = extract_main_text(table([page[:3] for page in pages], PAGES_SCHEMA))
    assert_same_rows(
        result_df.collect(), [(page_id, url, text) for page_id, url, _, text in pages]
    )


def test_preserves_recurring_subheadings_and_table_cells(table):
    blocks = [
        [generate_text(30, n), "Summary", "Year", "2020", generate_text(30, -n)]
        for n in range(1, 21)
    ]
    layout = "<div>Site</div><div><p>{}<h2>{}</h2><table><tr><td>{}<td>{}</table><p>{}</p><div>Share this</div></div>"
    result_df = extract_main_text(
        table(
            [(1, "http://a.test", layout.format(*parts)) for parts in blocks],
            PAGES_SCHEMA,
        )
    )
    assert_same_rows([row.text.split("\n\n") for row in result_df.collect()], blocks)


def test_unmarked_boilerplate_remains_without_site_style_tree():
    assert "Join our list" in extract_single_page(make_site_page("nameless", 3)[0])


@pytest.mark.parametrize("layout", ["semantic", "named"])
def test_single_page_falls_back_to_markup_heuristics(layout):
    source, expected = make_site_page(layout, 3)
    assert extract_single_page(source) == expected


def test_importance_is_one_minus_entropy(table):
    sources = [
        f"<div class=a>same</div><div class=b>half {n % 2}</div><div class=c><h{1 + n % 2}>own text {n}"
        for n in range(8)
    ]
    style_tree = {
        row.node: row
        for row in build_site_style_trees(
            table([(1, "http://a.test", page) for page in sources], PAGES_SCHEMA)
        ).collect()
    }
    constant, alternating, varying = (
        style_tree[element.node] for element in Page(sources[0]).elements[0].children
    )
    assert (constant.content, alternating.content) == pytest.approx(
        (0, 1 - math.log(4, 8))
    )
    assert (
        constant.presentation,
        varying.presentation,
        varying.layouts,
    ) == pytest.approx((0, math.log(2, 8), 2))


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        (
            "<p>a &amp; b&#33; &lt;p&gt; &#x1F680;&nbsp;&eacute &amp;lt; x < y",
            ["a & b! <p> \N{ROCKET} é &lt; x < y"],
        ),
        (
            "<P> one\n\t<B>tw</B>o<br>three<br> <br>four<p><b>five<br><p>six</p></b></i>",
            ["one two three", "four", "five", "six"],
        ),
        (
            "<title>t</title><script>a='</p><p>'</script><style>p{}</style><!-- <p>c --><p title='a>b'>seen",
            ["seen"],
        ),
        (
            "<p>a<span hidden>x</span><span style='display: none'><span>y</span>z</span><svg/>b<button>go</button>",
            ["ab"],
        ),
        (
            "<p>see <a href=/x/>this</a> for the rest of the story",
            ["see this for the rest of the story"],
        ),
        (
            "<h2>Head</h2><ul><li>one<li>two</ul><table><tr><td>x<td>y</table><pre> a\n b</pre>",
            ["Head", "one", "two", "x", "y", "a b"],
        ),
        (
            "<div><section><h1>T</h1><p>first part</section><section><p>second part</section></div>",
            ["T", "first part", "second part"],
        ),
        ("just text <!-- never closed <p>x", ["just text"]),
        ("<nav>menu</nav><footer>only a footer</footer>", []),
        ("<div>" * 20_000 + "deep &#" + "9" * 5000, ["deep \N{REPLACEMENT CHARACTER}"]),
    ],
    ids=range(10),
)
def test_parses_markup_into_text_blocks(source, blocks):
    assert extract_single_page(source) == "\n\n".join(blocks)


TAGS = "p div a b li td tr h1 h2 article section nav select script body br table form".split()
HTML_FRAGMENTS = [f"<{prefix}{tag}>" for tag in TAGS for prefix in ("", "/")] + [
    "<",
    ">",
    "<!--",
    "word ",
    "Comments",
    "='",
    "<p hidden>",
]


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40))
def test_malformed_html_yields_whitespace_normalized_blocks(fragments):
    assert all(
        block == " ".join(block.split())
        for block in extract_single_page("".join(fragments)).split("\n\n")
    )


def test_edge_case_rows(table):
    long_text = generate_text(200_000, 1)
    pages = [
        (1, None, "<p>a"),
        (2, "no host", ""),
        (3, "http://a.test", None),
        (None, None, None),
    ]
    pages += [(4, "http://b.test", "<p>twice")] * 2 + [
        (4, "http://b.test", f"<p>{long_text}")
    ]
    expected = [
        (page_id, url, (source or "").removeprefix("<p>"))
        for page_id, url, source in pages
    ]
    assert_same_rows(extract_main_text(table(pages, PAGES_SCHEMA)).collect(), expected)
    assert extract_main_text(table([], PAGES_SCHEMA)).collect() == []


def test_extracts_article_element_from_sample_pages(spark, folders):
    expected = []
    for page_id, url, source in read_sample_rows(
        folders["sample"], "pages", "page_id", "url", "html"
    ):
        parts = re.split(
            "<[^>]*>", source.partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.main_texts(spark, folders["sample"]).collect(), expected)
