"""Tests for HTML-to-text rendering, using synthetic pages and hand-written expected layouts."""

from __future__ import annotations

import html
import random
import re

import pytest

from tests.llm.texts import collect_column
from tillwatch.llm import queries
from tillwatch.llm.html_text import render, with_text

LAYOUT_CASES = {
    "<h1>A</h1><p>b\n <b> c</b>d<p>e<br>f<br><br>g<div>h</div>i": "A\n\nb cd\n\ne\nf\n\ng\n\nh\ni",
    "<p><b>a<br><p>b</p></p>c<div>d<br></div><div>e": "a\n\nb\n\nc\nd\ne",
    "a<!-- b <p>c": "a",
    "<h1>a<h2>b</h1>c": "a\n\nb\n\nc",
    "a &amp; b&nbsp;&lt;c&gt; &copy 1 < 2": "a & b\u00a0<c> © 1 < 2",
    "<head><title>t</title><style>p{}</style><script>x='</p>'</script><p>a<!-- b -->c": "ac",
    "<p hidden>a<p>b<span style='color:red; DISPLAY: none'>c<b>d</b></span>e": "be",
    "<div style='visibility:hidden'>a<i style='visibility:visible'>b</i></div>c": "b\nc",
    "<template><p>a</template><noscript>b</noscript><dialog>c</dialog><dialog open>d": "d",
    "a<span style='display:block'>b</span><div style='display:inline'>c</div>d": "a\nb\ncd",
    "<svg><title/><path/><text>a</text></svg> b<![if x]> c": "a b c",
    "x<pre>\n a\n\n   <b>b  c</b>\n</pre>y": "x\n\n a\n\n   b  c\n\ny",
    "a<ul><li>b<li>c<ol start=9><li>d<br>e<li>f</ol><li hidden>g<li>h</ul>i": (
        "a\n\n* b\n* c\n  9. d\n     e\n  10. f\n* h\n\ni"
    ),
    "<dl><dt>a<dd>b<dt>c<dd>d</dl><blockquote>e<br>f": "a\n  b\nc\n  d\n\n  e\n  f",
    "<table><caption>c<thead><th>name<th>n<tbody><tr><td>x<td>10<tr><td>long one<td>2</table>z": (
        "c\nname      n\nx         10\nlong one  2\n\nz"
    ),
    "<table><td rowspan=2>a<td colspan=2>wide cell<tr><td>b<br>c<td>d</table>": (
        "a  wide cell\n   b  d\n   c"
    ),
    "<table>stray<tr><td>a<td><table><td>b<td>c<tr><td>dd<td>e</table><td>f</table>": (
        "stray\na  b   c  f\n   dd  e"
    ),
}


@pytest.mark.parametrize("page", LAYOUT_CASES)
def test_renders_expected_layout(page):
    assert render(page) == LAYOUT_CASES[page]


@pytest.mark.parametrize(
    ("head", "shown"),
    [
        ("<style>.ad, #end { color: red; DISPLAY : none !important }</style>", "b d"),
        (
            "<style>@import 'x'; .ad{display:none} /* #end{display:none} */</style>",
            "b c d",
        ),
        ("<style>.tab{display:none} .tab.on{display:inline}</style>", "a b c d"),
        (
            "<style>.ad{display:none} @media (width>0){.ad{display:inline}}</style>",
            "a b c d",
        ),
        (
            "<style>@media print{p{} .ad{display:none}} #end{display:none}</style>",
            "a b d",
        ),
        ("<style media=print>.ad{display:none}</style>", "a b c d"),
        ("<style>nav .ad, .AD, .ad:empty{display:none}</style>", "a b c d"),
        ("<noscript><style>.ad{display:none}</style></noscript>", "a b c d"),
        ("<style>}} .ad{display:none} /* {{ </style>", "b c d"),
    ],
)
def test_stylesheets_apply_only_unconditional_hide_rules(head, shown):
    body = "<i class='big ad'>a</i> <i class='tab on'>b</i> <i id=end>c</i> "
    assert render(f"{head}{body}<i class=ad style='display:inline'>d</i>") == shown


@pytest.mark.parametrize("part", ["{", "/*", " ", "a", ".a,", ".a{display:none}", "; "])
def test_handles_very_long_stylesheet(part):
    assert render(f"<style>{part * 200_000}{{}}</style><p class=b>word") == "word"


def test_invalid_character_reference_renders_as_replacement_character():
    assert render(f"a&#{'9' * 5000};&#xD800;b") == "a\ufffd\ufffdb"


def test_malformed_html_does_not_drop_or_duplicate_words():
    rng = random.Random(1)
    tag_names = "p div ul ol li table tr td th tbody caption b pre h1 br dl dd select option form"
    tags = [f"<{slash}{name}>" for name in tag_names.split() for slash in ("", "", "/")]
    words = [f"w{i}" for i in range(10, 35)]
    for _ in range(1500):
        page = "".join(f"{rng.choice(tags)} {word} " for word in words)
        assert sorted(re.findall(r"w\d+", render(page))) == words


@pytest.mark.parametrize(
    "opening", ["<div>", "<ul><li>", "<table><td>", "<td>", "<p><b>", "<tr><td>"]
)
def test_preserves_text_of_deeply_nested_and_long_pages(opening):
    assert render("<table>" + f"{opening}word " * 20_000).count("word") == 20_000


@pytest.mark.parametrize("n_unclosed", [999, 1_000, 20_000])
def test_hidden_element_closes_regardless_of_unclosed_child_tags(n_unclosed):
    unclosed_tags = "<b>x" * n_unclosed
    assert render(f"a<span hidden>{unclosed_tags}</span>b") == "ab"
    assert render(f"<p hidden>{unclosed_tags}<p>b") == "b"
    assert (
        render(f"a<span hidden><button>{unclosed_tags}{'</span>' * n_unclosed}x") == "a"
    )


def test_handles_edge_case_rows_column_collisions_and_empty_input(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "<p>a"),
        (3, "<p>a"),
        (4, "<a href='"),
        (None, "plain"),
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, html string").selectExpr(
        "*", "1 text"
    )
    assert collect_column(with_text(pages_df), "text", "page_id") == [
        "",
        "",
        "a",
        "a",
        "",
        "plain",
    ]
    assert with_text(pages_df.where("false")).collect() == []


def test_query_preserves_all_visible_words_in_order(spark, sample_dir):
    pages = collect_column(
        spark.read.parquet(f"{sample_dir}/pages.parquet"), "html", "page_id"
    )
    texts = collect_column(queries.page_texts(spark, sample_dir), "text", "page_id")
    for page, text in zip(pages, texts, strict=True):
        visible_text = html.unescape(re.sub(r"(?s)<head>.*?</head>|<[^>]*>", " ", page))
        assert re.sub(r"(?m)^\* ", "", text).split() == visible_text.split()
