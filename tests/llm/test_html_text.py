import time

import pytest
from pyspark.sql import functions as F

from curbside.llm.html_text import extract_text, visible_text

# Made-up pages and the text that a reader sees.
CASES = {
    "<p>One<p>two <b>bold</b><div>three</div>four": "One\n\ntwo bold\n\nthree\nfour",
    "<head><title>T</title><p>body starts": "body starts",
    "a<br>b<br/>c  d\n e": "a\nb\nc d e",
    "<ul><li>one<li>two<ul><li>in</ul><li>three</ul>after": "- one\n- two\n  - in\n- three\n\nafter",
    "<ol start=9><li>x<li>y<p>more</ol>": "9. x\n10. y\n\n    more",
    "<table><tr><th>Name<th>Price<tr><td>Tea<td>2.50<tr><td colspan=2>all of it</table>": "Name  Price\nTea   2.50\nall of it",
    "<table><tr><td rowspan=2>A<td>b<tr><td>c</table>x": "A  b\n   c\n\nx",
    "<pre>a\n  b &lt; c\n</pre>": "a\n  b < c",
    "<p hidden>no</p><p style='display: none'>no</p><p>yes<span style=\"visibility:hidden\">no</span>": "yes",
    "<style>.ad, #x {display:none} p{margin:0}</style><p class='big ad'>no</p><i id=x>no</i>yes": "yes",
    "<script>if (a<b) '</p>'</script>x<!-- y --><noscript>no</noscript>": "x",
    "1 < 2 && a&nbsp;b &eacute;&#33; <": "1 < 2 && a b é! <",
    "<b>x<p>y</b>z</p>w": "x\n\nyz\n\nw",
    "<dl><dt>term<dd>meaning<dt>next</dl>": "term\n  meaning\nnext",
    "<p>open <a href='>'>link</a> <b>never closed": "open link never closed",
    "x <a href=\"lost>quote</a> y": "x quote y",
    "": "",
    "<style>@media print { .nav { display: none } } @media (max-width: 600px) {.nav{display:none}}</style><p class=nav>menu": "menu",
    "<style media=print>p{display:none}</style><p>a": "a",
    "<style>@media screen and (min-width: 600px) { .small { display: none } }</style><p class=small>no</p>yes": "yes",
    "<style>.a, .b {display:none} /* .a{} */ .a {display:block}</style><p class=a>yes<p class=b>no": "yes",
    "<style>.hidden{display:none} @media (width >= 48em){.md\\:block{display:block}}</style><p class='hidden md:block'>yes": "yes",
    "<style>#x{display:none} p{display:block} .y{display:none!important} .y.y{display:block}</style><p id=x>no<p class=y>no<p>yes": "yes",
    "<style>nav ul > li.sub {display:none}</style><nav><ul><li class=sub>no<li>yes</ul></nav><ul><li class=sub>kept</ul>":
        "- yes\n\n- kept",
    "<style>.m{display:none} .m:hover{display:block} .n:not(.m){display:flex}</style><p class='n m'>no<p class=n>yes": "yes",
    "<style>p:first-child{display:none}</style><p>a<p>b": "a\n\nb",
    "<style>.t{visibility:hidden} .t b{visibility:visible}</style><p class=t>no <b>yes</b>": "yes",
    "<style>@import url(x); .a { .b {display:none} }</style><p class=b>yes<div class=a><i class=b>no</i></div>": "yes",
    "<p hidden style='display:none; display:block'>yes": "yes",
    "Sales<svg viewBox='0 0 9 9'><title>no</title><defs/><path d='M0'/><text x=1>Mon<tspan>day</tspan></text><text>12</text></svg>up":
        "Sales Monday 12 up",
    "<svg/>a<svg><g>no</g><foreignObject><p>b</p></foreignObject></svg>": "a\n\nb",
}


@pytest.mark.parametrize("html", CASES)
def test_layout(html):
    assert visible_text(html) == CASES[html]


def test_deep_nesting_keeps_text():
    assert visible_text("<div>" * 5000 + "deep") == "deep"
    assert visible_text("<li>" + "<ul><li>" * 300 + "deep").strip().endswith("- deep")


def test_rows(spark):
    pages = spark.createDataFrame([(1, "<p>a"), (1, "<p>a"), (None, None), (2, "")], "page_id long, html string")
    got = extract_text(pages.withColumn("visible", F.lit(3)), carry=["visible"]).collect()
    assert sorted((r.doc_id or 0, r.visible, r.carried.visible) for r in got) == [(0, "", 3), (1, "a", 3), (1, "a", 3), (2, "", 3)]
    assert extract_text(pages.limit(0)).count() == 0


def test_no_visible_word_is_lost(spark, data_dir):
    """Pages hide only their head and scripts, so all other words must come through in order."""
    import re
    from html import unescape

    for row in spark.read.parquet(f"{data_dir}/sf0.001/pages.parquet").limit(200).collect():
        body = re.sub(r"(?s)<head>.*?</head>|<!--.*?-->", " ", row.html)
        want = unescape(re.sub(r"</?(?:a|b)\b[^>]*>", "", body))
        want = re.sub(r"<[^<>]*>", " ", want).split()
        assert [w for w in visible_text(row.html).split() if w != "-"] == [w for w in want if w != "-"]


def test_broken_pages_take_time_in_proportion():
    count = 50_000
    pages = ["<b>" * count + "x" + "</i>" * count, "<i><div>" + "<b>" * count + "x" + "</i>" * count, "x" + "<a " * count,
             "<b>" * count + "<li>x" * 3 + "<u/>" * count]
    began = time.monotonic()
    assert [visible_text(p).split()[-1][:1] for p in pages[:2]] == ["x", "x"]
    assert visible_text(pages[2]).startswith("x") and visible_text(pages[3]).count("x") == 3
    assert time.monotonic() - began < 20
