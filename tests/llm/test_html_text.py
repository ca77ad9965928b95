"""Tests for HTML block parsing, minimum cuts and main text extraction. All pages are synthetic."""

import html
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ranktide.llm.html_blocks import parse_page
from ranktide.llm.html_text import (
    PRIOR_WEIGHTS,
    select_content_blocks,
    extract_main_text,
    train_block_classifier,
)
from ranktide.llm.min_cut import minimum_cut
from tests.llm.support import make_dataframe, generate_prose, with_conflicting_columns
from tests.support.results import values

ONE = generate_prose(1)
TWO = generate_prose(2)
NOISE = generate_prose(3, 40)
MENU = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(6))
FRAGMENTS = (
    "< > </ <p> </p> <a> </a> <li> <nav> <article> <main> <form> <div> </div> <section> <td> <h1> </h1> <h2> <!-- "
    "= ' & / x Comments"
).split()
NAV = f"<nav><ul>{MENU}</ul></nav>"
FOOTER = f"<footer>{NOISE}</footer>"
BODY = f"<p>{ONE}</p><p>Yes.</p><p>{TWO}</p>"
COMMENTS = "".join(
    f"<div><b>Reader {n}</b><p>{generate_prose(20 + n, 60)}</p></div>" for n in range(8)
)
LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1><p>Our motto.</p></header><nav><ul>{MENU}</ul></nav>
        <div class="cookieNotice"><p>{NOISE}</p></div><main><article><header><h1>Title</h1><p>By someone</p></header>
        <p>{ONE}</p><p class="ad">{NOISE}<br>{NOISE}</p><p>Yes.<span class="sponsored">Buy now.</span></p>
        <form><label>Mail</label><input></form><p>{TWO}</p>
        <section id="comments"><article><p>{generate_prose(4, 900)}</p></article></section></article>
        <aside><p>{NOISE}</p></aside></main><p>{NOISE}</p><footer>{NOISE}</footer>""",
    "class names": f"""<body class="has-sidebar"><div id="top-menu">{MENU}</div><div class="content"><h1>Title</h1>
        <div>{ONE}</div><div>Yes.</div><div>{TWO}</div></div><div class="side_bar"><p>{NOISE}</p></div>""",
    "no hints": f"""<div><ul>{MENU}</ul></div><div><h1>Title</h1><p>{ONE}<p>Yes.<p>{TWO}</div>
        <div><div><a href="/">Imprint</a> | <a href="/">Privacy</a></div><div>&copy; Site</div></div>""",
    "a table": f"""<table><tr><td><ul>{MENU}</ul><td><div><h1>Title</h1>{ONE}<br>Yes.<br><br>{TWO}</div></table>""",
    "a form around all": f"""<form><div class="layout-with-sidebar"><nav>{MENU}</nav>
        <div><h1><a href="/">Title</a></h1><p>{ONE}</p><p><a href="/">Yes.</a></p><p>{TWO}</p></div></div></form>""",
    "a form around an article": f"<form>{NAV}<article><h2>Title</h2>{BODY}</article>{FOOTER}</form>",
    "a form around a main role": f'<form>{NAV}<div role="main"><h2>Title</h2>{BODY}</div>{FOOTER}</form>',
    "a class for what is absent": f'{NAV}<div class="page no-sidebar"><h2>Title</h2>{BODY}</div>{FOOTER}',
    "classes for topics": f'{NAV}<article class="post category-social tag-search"><h2>Title</h2>{BODY}</article>',
    "more comments than article": f"""<article class="post has-comments"><h1>Title</h1>{BODY}</article>
        <div id="comments">{COMMENTS}</div>""",
    "comments under a heading": f"<article><h1>Title</h1>{BODY}<section><h3>8 Comments</h3>{COMMENTS}</article>",
    "comments with a label": f'<article><h1>Title</h1>{BODY}<section aria-label="Comments">{COMMENTS}</article>',
    "comments without hints": f"<div><ul>{MENU}</ul></div><div><h1>Title</h1>{BODY}</div><div>{COMMENTS}</div>",
    "names of joined words": f"""<article><h1>Title</h1>{BODY}<div class="adbox">{NOISE}</div>
        <ol class="commentlist">{COMMENTS}</ol></article>""",
    "a headline beside the text": f'{NAV}<div><h1>Title</h1><div class="entry-content">{BODY}</div></div>{FOOTER}',
    "a headline in its own box": f'<main><div class="post-title"><h1>Title</h1></div><div class="post-body">{BODY}',
    "a header in the main part": f"{NAV}<main><header><h1>Title</h1><p>Today</p></header>{BODY}</main>{FOOTER}",
    "the site's name before all": f"<div><h1>Site</h1><article><h2>Title</h2>{BODY}</article></div>",
    "sections": f"{NAV}<div><h1>Title</h1><section><p>{ONE}</section><section><p>Yes.</section><section><p>{TWO}",
    "an anchor left open": f'{NAV}<a name="top"><div><h1>Title</h1><div>{ONE}</div><div>Yes.</div><div>{TWO}</div>',
    "a value that ends in a slash": f"<div class=sidebar data-url=/x/><p>{NOISE}</p></div><div><h1>Title</h1>{BODY}",
}


@pytest.fixture(scope="module")
def trained(spark, tiny_dir):
    return train_block_classifier(spark.read.parquet(f"{tiny_dir}/pages.parquet"))


def main_text(page, weights=PRIOR_WEIGHTS, smoothness=2.0):
    return [
        block.text
        for block in select_content_blocks(*parse_page(page), weights, smoothness)
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 8))),
)
def test_minimum_cut_returns_lowest_cost_labelling(scores, edges):
    def compute_cost(labels):
        unary_cost = sum(
            abs(score) for score, label in zip(scores, labels) if (score > 0) != label
        )
        return unary_cost + sum(
            capacity for a, b, capacity in edges if labels[a] != labels[b]
        ), sum(labels)

    assert tuple(minimum_cut(scores, edges)) == min(
        product([False, True], repeat=7), key=compute_cost
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<P>a <B>b</b>c\n\t d&nbsp;&amp;lt; &#x1F600; 1 < 2<p>e",
            ["a bc d &lt; \U0001f600 1 < 2", "e"],
        ),
        (
            '<title>t</title><script>x = "</p><p>"</script ><style>p{}</style>a<!-- <p>b --><?pi?>c',
            ["ac"],
        ),
        (
            "<p title=\"a > b\" x='>'>a<span hidden>b</span><button>c</button><svg><text>d</text></svg>e",
            ["ae"],
        ),
        (
            '<div>a<p style="display: none">b</p><div>c</div>d</b></p></div><ul><li>e<li>f</ul>',
            list("acdef"),
        ),
        ("<b><p>a</b>b</p><p>cut <a href='", ["ab", "cut"]),
        ("<p>&#" + "9" * 5000 + "; &#" + "0" * 5000 + "65;", ["\ufffd A"]),
    ],
    ids=["inline", "raw text", "hidden", "nesting", "malformed", "long references"],
)
def test_blocks_contain_visible_text(page, expected):
    assert [block.text for block in parse_page(page)[1]] == expected


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_extraction_handles_arbitrary_markup(page):
    assert all(text == text.strip() != "" for text in main_text(page))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_every_layout(layout, trained):
    assert (
        main_text(LAYOUTS[layout])
        == main_text(LAYOUTS[layout], trained)
        == ["Title", ONE, "Yes.", TWO]
    )


@pytest.mark.parametrize("around", ["div", "main", "article"])
def test_keeps_article_lists_and_tables_and_drops_link_lists(around, trained):
    items = [f"Item {n}" for n in range(12)]
    list_and_table = (
        "<ul><li>" + "<li>".join(items) + "</ul><table><tr><th>Key<td>Value</table>"
    )
    page = f"{NAV}<{around}><h1>Title</h1>{BODY}{list_and_table}</{around}><div><ul>{MENU}<li>More</ul></div>{FOOTER}"
    assert (
        main_text(page)
        == main_text(page, trained)
        == ["Title", ONE, "Yes.", TWO, *items, "Key", "Value"]
    )


def test_smoothness_keeps_link_between_paragraphs():
    page = f'<div><p>{ONE}</p><p><a href="/">The full report</a></p><p>{TWO}</p></div>'
    assert main_text(page, smoothness=0) == [ONE, TWO]
    assert main_text(page, smoothness=3) == [ONE, "The full report", TWO]


def test_extracts_exact_article_text_from_held_out_pages(spark, sample_dir, trained):
    pages = spark.read.parquet(f"{sample_dir}/pages.parquet")
    assert trained != PRIOR_WEIGHTS
    for page, text in values(
        pages.join(extract_main_text(pages, trained), "page_id"), "html", "text"
    ):
        parts = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace("<b>", ""),
        )
        assert text == "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )


def test_handles_edge_case_rows_and_long_or_deeply_nested_pages(spark):
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", f"<nav>{MENU}</nav>"),
        *[(None, "u", ONE)] * 2,
    ]
    rows += [
        (4, "u", "<article>" + "<p>Short one." * 30_000),
        (5, "u", "<div>" * 30_000 + f"<p>{ONE}"),
    ]
    texts = values(
        extract_main_text(
            with_conflicting_columns(make_dataframe(spark, rows, "pages"))
        ),
        "text",
        order=["page_id"],
    )
    assert texts == [ONE, ONE, "", "", "", "\n".join(["Short one."] * 30_000), ONE]
