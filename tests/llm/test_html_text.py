import time

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpora import assert_rows_equal, table
from tests.support import to_records
from tillquant.llm.html_text import extract_text, render_html

PAGE_CASES = {
    "blocks": (
        "<h1>A</h1>b<div>c</div><div></div><div>d</div><p>e<p>f",
        "A\n\nb\nc\nd\n\ne\n\nf",
    ),
    "inline": (
        "<p> a\n <b>b</b><i>c </i> d&nbsp;&nbsp;&amp; &copy; 1 < 2",
        "a bc d  & © 1 < 2",
    ),
    "breaks": (
        "a<br>b<br><br>c<br><p><b>d<br><p>e</p></p>f",
        "a\nb\n\nc\n\nd\n\ne\n\nf",
    ),
    "implied head": (
        '<title>T</title><script>t="</p>"</script><style>p{}</style><!-- c -->a',
        "a",
    ),
    "unclosed head": ("<html><head><meta charset=x><p>a</body></html>b", "ab"),
    "hidden": (
        '<p hidden>a<p style="color:red; DISPLAY: none">b<p>c<template><p>d</template>',
        "c",
    ),
    "visibility": (
        '<div style="visibility:hidden">a<b style="visibility:visible">b</b></div>',
        "b",
    ),
    "style sheet": (
        "<style>.x,#y{display:none} p.x{display:block} @media print{b{display:none}}</style>"
        "<i class='z x'>a</i><i id=y>b</i><p class=x><b>c",
        "c",
    ),
    "closed parts": (
        "<details><summary>a</summary>b</details><details open>c</details><dialog>d</dialog>",
        "a\nc",
    ),
    "preformatted": ("a<pre>\n  b  c\r\n\n d</pre>e", "a\n\n  b  c\n\n d\n\ne"),
    "lists": (
        "<ul><li>a<ol start=9><li>b<li>c<br>d<li hidden>x<li value=3>e</ol><li><p>f<p>g</ul>h",
        "- a\n  9. b\n  10. c\n      d\n  3. e\n- f\n\n  g\n\nh",
    ),
    "reversed list": ("<ol reversed><li>a<li>b</ol>", "2. a\n1. b"),
    "definitions": (
        "<dl><dt>a<dd>b<dt>c<dd>d</dl><blockquote>e</blockquote>",
        "a\n  b\nc\n  d\n\n  e",
    ),
    "table": (
        "<table><caption>T</caption><tfoot><td>sum<td>3<tbody><th>name<th>n<tr><td>日本<td>1<tr><td>a<br>b<td>2</table>c",
        "T\nname | n\n日本 | 1\na    | 2\nb\nsum  | 3\n\nc",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td colspan=2>wide cell<td>z<tr><td>b<td>c<td>d</table>",
        "a | wide cell | z\n  | b | c     | d",
    ),
    "nested table": (
        "<table><td>a<td><table><td>b<td>c<tr><td>dd<td>e</table></table>",
        "a | b  | c\n  | dd | e",
    ),
    "stray text": ("<table><tr><td>a</td>b</tr></table><td>c", "b\na\n\nc"),
    "misnested": ("<b><p>a</b>b</p>c<i hidden><u>d</i>e", "ab\n\nce"),
    "raw text": (
        "<title><table></title><noscript><table></NOSCRIPT><xmp><b>&lt;</xmp><textarea><p>&lt;",
        "<b>&lt;\n\n<p><",
    ),
    "attributes": (
        """<P title="a>b" data-x=c=" HIDDEN>x</p><i title='"' hidden hidden=no>y</i>z""",
        "z",
    ),
    "declarations": (
        "<?xml a?><!doctype html>a<![odd]>b</ c><!-->d<!-- > --!>e<!-- f",
        "abde",
    ),
    "cut off": ("a<a href='b>c", "a"),
    "references": (f"&#{'0' * 5_000}65;&#{'9' * 5_000};&#x42;c&shy;d", "A\ufffdBcd"),
    "selectors": (
        "<style>nav .a, DIV.b, .c.d, a:hover, p>i{display:none} .e{display:none!important} #f{display:block}</style>"
        "<nav><p><b class=a>1</nav><div class=b>2</div><i class='c d'>3</i><p id=f class=e style=display:block>4</p>"
        "<i class=a>a</i><i class=c>b</i><a>c",
        "abc",
    ),
    "kept lines": ("<p style='white-space: pre-line'>a   b \n c", "a b\nc"),
    "list in a list": ("<ol><li>a</li><ul><li>b</ul><li>c</ol>", "1. a\n  - b\n2. c"),
    "controls": (
        "<button>a</button><input value=b><input placeholder=c><input type=password value=d>e",
        "a b c e",
    ),
    "self-closing": ("<svg><title/><text>a</text></svg><div hidden/>b</div>c", "ac"),
}
TAGS = "a b br blockquote caption dd div dl h1 li ol option p pre select table tbody td tfoot tr ul".split()
MARKUP_STRATEGY = st.lists(
    st.sampled_from(
        [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")] + ["x"] * 12
    ),
    max_size=60,
)


@pytest.mark.parametrize("name", PAGE_CASES)
def test_renders_expected_text(name):
    html, expected = PAGE_CASES[name]
    assert render_html(html) == expected


@given(MARKUP_STRATEGY)
def test_tag_soup_does_not_drop_or_duplicate_text(fragments):
    assert render_html("".join(fragments)).count("x") == fragments.count("x")


@given(st.text("<>![]-/&#;='\" ax\n"))
def test_malformed_markup_does_not_raise(html):
    assert isinstance(render_html(html), str)


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<ul><li>", "<blockquote>", "<table><td>"]
)
def test_deep_nesting_preserves_all_text(opening):
    assert render_html(f"{opening}x" * 2_000).count("x") == 2_000


@pytest.mark.parametrize(
    "unfinished",
    ["<a ", "<a b='", "<a b=", "<!--", "<![", "</", "<script>", "<style>{a "],
)
def test_unterminated_markup_parses_in_linear_time(unfinished):
    start_time = time.process_time()
    assert render_html("x" + unfinished * 100_000) == "x"
    assert time.process_time() - start_time < 5


def test_extract_text_preserves_rows_and_overwrites_text_column(spark):
    text_by_html = {None: None, "": "", "<script>x</script>": "", "<p>a": "a"}
    text_by_html["<p>word" * 100_000] = "\n\n".join(["word"] * 100_000)
    rows = [*enumerate(text_by_html), (None, "<p>a"), (None, "<p>a")]
    pages_df = table(spark, rows, "page_id bigint, html string").withColumn(
        "text", lit("old")
    )
    assert extract_text(pages_df).columns == pages_df.columns
    expected = [
        {"page_id": page_id, "text": text_by_html[html]} for page_id, html in rows
    ]
    assert_rows_equal(extract_text(pages_df).select("page_id", "text"), expected)
    assert to_records(extract_text(pages_df.limit(0))) == []
