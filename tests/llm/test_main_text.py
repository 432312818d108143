"""Tests for main text extraction. The pages here, including their ads and user comments, are synthetic."""

import html
import random
import re

import pyarrow as pa
import pytest

from guildhall.llm import queries
from guildhall.llm.main_text import (
    TokenWeights,
    find_max_subarray,
    extract_main_text,
    fit_weights,
    extract_page_text,
)
from tests.llm.corpus import create_pages_df, prose, table, with_conflicting_columns
from tests.support import sort_rows, values

ONE = prose(60, 1)
TWO = prose(45, 2)
CHATTER = prose(30, 3)
HEADLINE = "<h1>The headline of it</h1>"
PROSE = (
    f"<p>{ONE}</p><h2>Part</h2><ul><li>a<li>b</ul><p>{TWO} <a href=x>link</a><p>End."
)
BODY = HEADLINE + PROSE
BODY_WITH_DIVS = re.sub("<p>(.*?)(</p>|(?=<p>)|$)", r"<div>\1</div>", BODY)
EXPECTED_TEXT = f"The headline of it\n\n{ONE}\n\nPart\n\na\n\nb\n\n{TWO} link\n\nEnd."
BODY_WITH_BOILERPLATE = BODY.replace(
    "<h2>", f"<div class='inline-ad'><p>{CHATTER}</div><form>Join<input></form><h2>"
)
LINKS = "<ul>" + "<li><a href='/a>b'>Some other page</a></li>" * 12 + "</ul>"
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{BODY_WITH_BOILERPLATE}</article>"
    f"<section id=comments>{f'<article><p>{CHATTER}</article>' * 9}</section></main><footer>{CHATTER}</footer>",
    "named divs": f"<div id=cookieNotice>{CHATTER}</div><div class=content>{BODY_WITH_BOILERPLATE}</div>"
    f"<div class=sidebar><p>{CHATTER}</div><div class=comment-list>{f'<p>{CHATTER}' * 9}</div>",
    "nameless divs": f"<div><div>{LINKS}</div><div><p>{CHATTER}</div><div>{BODY}</div>"
    f"<div>{f'<div><b>Reader</b><p>{CHATTER}</p><a href=r>Reply</a></div>' * 3}</div></div>",
    "table": f"<TABLE><TR><TD>{LINKS}<TD>{BODY}</TD><TD>Buy now</TABLE>",
    "wrapped in a form": f"<form><div class=has-sidebar><div>{BODY}</div><aside>{CHATTER}</aside></div></form>",
    "long nameless comments": f"<main><div>{HEADLINE}</div><div>{PROSE}</div><div>{f'<p>{CHATTER}' * 9}</div></main>",
    "split by a nameless advert": f"<div>{HEADLINE}<div class=x1>"
    f"{PROSE.replace('<h2>', '</div><div class=x2><a href=x>Buy this now</a></div><div class=x1><h2>')}</div>"
    f"<div class=x3><p>{CHATTER}</div></div>",
    "divs as paragraphs": f"<div>{CHATTER}</div><div>{BODY_WITH_DIVS}</div>",
    "a list of links within": f"<div><h1>Site</h1>{LINKS}</div><div>{BODY.replace('<h2>', LINKS + '<h2>')}</div>",
    "nameless comments within": f"<div>{BODY}<div>{f'<div><b>Reader</b><p>{CHATTER}</div>' * 5}</div></div>",
    "teasers": f"<div>{BODY}</div>{'<article><h3>Also</h3><p>Read this too</article>' * 3}",
    "own header": f"<article>{BODY.replace('<h1>', '<header><h1>').replace('</h1>', '</h1></header>')}",
}


@pytest.fixture(scope="module")
def learnt(spark, sample_dir):
    return fit_weights(queries.read_table(spark, sample_dir, "pages"))


def test_max_subarray_matches_brute_force():
    rng = random.Random(1)
    for size in list(range(14)) * 30:
        scores = [rng.randint(-4, 3) for _ in range(size)]
        max_sum = max(
            sum(scores[start:end])
            for end in range(size + 1)
            for start in range(end + 1)
        )
        assert sum(scores[slice(*find_max_subarray(scores))]) == max_sum
    assert find_max_subarray([2, -5, 2]) == (0, 1)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(learnt, layout):
    page = f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body>{LAYOUTS[layout]}"
    assert (
        extract_page_text(page, learnt)
        == extract_page_text(page, TokenWeights())
        == EXPECTED_TEXT
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a &amp;lt; b&nbsp;&#233;&#x1F600; <b>bo</b>ld\n\t 1 < 2</p>",
            "a &lt; b é😀 bold 1 < 2",
        ),
        ("<p>one<br>line<br> <br>next", "one line\n\nnext"),
        (
            "<p>a<script>x = '</p><p>b'</SCRIPT ><!-- <p>c --> d<span hidden>e</span>",
            "a d",
        ),
        ("</div>plain words<a href='cut", "plain words"),
        ("<p>&#" + "9" * 5_000 + ";", "\N{REPLACEMENT CHARACTER}"),
        ("<div>" * 20_000 + "deep" + "</b>" * 20_000, "deep"),
        ("<nav>only a menu</nav><!-- never closed", ""),
    ],
    ids=[
        "references",
        "breaks",
        "hidden",
        "broken",
        "long reference",
        "deep",
        "no article",
    ],
)
def test_converts_html_to_plain_text_blocks(page, text):
    assert extract_page_text(page, TokenWeights()) == text


def test_fitting_on_labelled_pages_changes_extracted_text(spark):
    page = f"<article><h1>Title</h1><p>{ONE}</p></article><p>{CHATTER}</p>"
    label = f"Title\n\n{ONE}\n\n{CHATTER}"
    rows = [(page_id, None, page, label if page_id else None) for page_id in range(900)]
    labelled_df = table(
        spark,
        rows,
        page_id=pa.int64(),
        url=pa.string(),
        html=pa.string(),
        wanted=pa.string(),
    )
    weights = fit_weights(labelled_df, "wanted")
    assert (
        extract_page_text(page, weights)
        == label
        != extract_page_text(page, TokenWeights())
    )
    assert all(
        (weight > 0) == token_type.is_word for token_type, weight in weights.items()
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = prose(200_000, 4)
    rows = [
        (None, None, None),
        (1, "u", ""),
        (2, "u", "<p>x"),
        (2, "u", "<p>x"),
        (3, "v", f"<main>{long_text}"),
    ]
    pages_df = with_conflicting_columns(create_pages_df(spark, rows), "text", "label")
    expected = [
        (*row[:2], text) for row, text in zip(rows, ["", "", "x", "x", long_text])
    ]
    assert values(extract_main_text(pages_df, fit_weights(pages_df))) == expected
    assert (
        extract_main_text(
            create_pages_df(spark, []), fit_weights(create_pages_df(spark, []))
        ).collect()
        == []
    )


def test_extracts_held_out_pages_exactly_with_or_without_article_tags(
    spark, samples, learnt
):
    data_dir, expected = str(samples / "sf0.1"), []
    for page_id, url, page in queries.read_table(spark, data_dir, "pages").collect():
        blocks = re.split(
            "</?p>|</h1>", page[page.index("<article>") : page.index("</article>")]
        )
        text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )
        expected.append((page_id, url, text, len(text)))
        assert extract_page_text(page.replace("article>", "div>"), learnt) == text
    assert values(queries.page_texts(spark, data_dir)) == sort_rows(expected)
