"""Tests for HTML text extraction on synthetic pages, many of them deliberately malformed."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardflow.llm.html_text import render, extract_visible_text
from tests.comparison import collect_sorted_rows
from tests.llm.made_up import table, with_conflicting_columns

LAYOUT_CASES = {
    "<h1>Top</h1><p>one\n  two<p>three<div>a</div><div>b</div>": "Top\n\none two\n\nthree\n\na\nb",
    "a <b> b </b> <i>c</i>d<br>e<br><br>f": "a b cd\ne\n\nf",
    "<p>a<br><p>b": "a\n\nb",
    "a<pre>\n  x <b> y</b>\n\n z</pre>b": "a\n\n  x  y\n\n z\n\nb",
    "<blockquote><p>a<p>b</blockquote><dl><dt>c<dd>d<dt>e</dl>": "  a\n\n  b\n\nc\n  d\ne",
    "<ul><li>a<ol start=9><li>b<li>c<br>d</ol><li>e</ul>": "- a\n  9. b\n  10. c\n      d\n- e",
    "<ol reversed><li>a<li value=7>b<li>c</ol>": "3. a\n7. b\n6. c",
    "<span style='display:block'>a</span><div style='display: inline'>b</div>c": "a\nbc",
    "<select><option>a<option>b</select>": "a\nb",
    "<ol type=a start=26><li>x<li>y<li value=0>z</ol>": "z. x\naa. y\n0. z",
    "<ol type=I start=1994><li>x<li type=1>y</ol>": "MCMXCIV. x\n1995. y",
    "<ul style='list-style: none'><li>a<li>b</ul>": "a\nb",
}
TABLE_CASES = {
    "<table><tr><th>Name<th>N<tr><td>ab<td align=right>7<tr><td>c<td>100</table>": (
        "Name  N\nab      7\nc     100"
    ),
    "<table><td rowspan=2>a<td>b<td>c<tr><td colspan=2>wide one<tr><td>d<td><td>e": (
        "a  b  c\n   wide one\nd     e"
    ),
    "<table><caption>T<tfoot><td>z<tbody><td>a<br>bb<td>c</table>": "T\na   c\nbb\nz",
    "<table><tr><td>日本<td>x<tr><td>e\u0301<td>y</table>": "日本  x\ne\u0301     y",
    "<table><tr>stray<td>a<td><table><td>b<td>c<tr><td>d</table></table>e": (
        "stray\na  b  c\n   d\n\ne"
    ),
    "<table><tr hidden><td>a<tr><td hidden>b<td>c</table><td>d": "c\n\nd",
}
VISIBILITY_CASES = {
    "<head><title>t</title><style>p{}</style><script>'</p>'</script>a<!-- <p>b -->": "a",
    "<p hidden>a<p>b<span STYLE='color:red; DISPLAY : none'>c<i>d</i></span>e": "be",
    "<div style='visibility:hidden'>a<b style='visibility:visible'>b</b></div>": "b",
    "<template><td>a</template><noscript>b</noscript><video>c</video><p aria-hidden=true>d": "d",
    "<details><summary>a</summary>b</details><details open>c</details><dialog>d</dialog>": "a\nc",
    "<svg><title/><desc>a</desc><text>b</text></svg><input type=hidden value=c>": "b",
    "<ul><li hidden>a<li>b</ul><span hidden><p>c</span>d": "- b\n\nd",
}
STYLESHEET_CASES = {
    "<b class='x ad'>a</b><b class=AD>b</b><i id=k>c</i><style>.ad,#k{display: none}</style>": "b",
    "<style>nav b, p > i {display:none}</style><nav><u><b>a</b></u></nav><p><i>b</i><u><i>c": "c",
    "<style>#k {display:inline} b.x {display:none} b {display:block}</style>"
    "<b class=x id=k>a</b><b class=x>b</b><b>c</b>": "a\nc",
    "<style>b {display:none} i {display:none ! important}</style>"
    "<b style='display:inline'>a</b><i style='display:inline'>b</i>": "a",
    "<style>@import 'x'; @media print {b {display:none}} @media screen {i {display:none}}"
    "@media (max-width: 9px) {u {display:none}}</style><b>a</b><i>b</i><u>c</u>": "ac",
    "<style>/* b {display:none} */ i {content: '}'; visibility: hidden}</style><b>a</b><i>b": "a",
    "<style>b:hover, i + b, b::after, :not(i, b, u) {display:none}</style><i>a</i><b>b</b>": "ab",
    "<style>[data-x], [role='tip'] {display:none}</style><b data-x>a</b><b role=tip>b</b>c": "c",
    "<style>body, html > .js > b {display:none}</style><body class=js><b>a</b>b": "b",
    "<!-- <style>b {display:none}</style> --><template><style>b {display:none}</style></template>"
    "<style media=print>b {display:none}</style><b>a</b>": "a",
    "<style>.n {text-align:right} ol {list-style-type:lower-roman}</style>"
    "<table><td class=n>7<tr><td>100</table><ol><li>a<li>b": "  7\n100\n\ni. a\nii. b",
    "<style>}} {{ b [ {display:none</style><b>a": "a",
}
MALFORMED_CASES = {
    "a < b &amp; c &lt;d&gt; &#233; &nosuch; <a title='x > y' href=/z>e</a>": (
        "a < b & c <d> é &nosuch; e"
    ),
    "a</p>b</div></br>c<b><p>d</b>e": "a\n\nb\nc\n\nde",
    "a<!-- open": "a",
    "a<p class='open": "a",
    "a<script>open": "a",
    "&#" + "9" * 5000 + ";&#" + "0" * 5000 + "65;": "\ufffdA",
}


@pytest.mark.parametrize(
    "cases",
    [LAYOUT_CASES, TABLE_CASES, VISIBILITY_CASES, STYLESHEET_CASES, MALFORMED_CASES],
)
def test_pages_render_to_expected_text(cases):
    assert {page: render(page) for page in cases} == cases


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from(
            "p div b a ul li table tr td caption tbody pre h1 br dd".split()
        )
    ),
    st.randoms(),
    st.sampled_from([0, 97]),
)
def test_malformed_html_never_drops_or_duplicates_words(tags, rng, depth):
    page = "".join(
        f"<{rng.choice(['', '', '/'])}{tag}>w{n}." for n, tag in enumerate(tags)
    )
    word_ids = re.findall(r"w(\d+)\.", render("<div>" * depth + page))
    assert sorted(map(int, word_ids)) == list(range(len(tags)))


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from([*"{};,>[]()'\"*.#:@ b", "@media", "/*", "{display:none}"])
    )
)
def test_stylesheets_never_hide_top_level_text(css_fragments):
    assert render(f"<style>{''.join(css_fragments)}</style>a<b>b</b>") in ("a", "ab")


def test_selectors_match_deeply_nested_elements():
    page = "<style>main div b {display:none}</style><main>" + "<div><b>x</b>y" * 20_000
    assert render(page) == "\n".join("y" * 20_000)


def test_extraction_handles_null_deeply_nested_and_long_pages(spark):
    pages = [
        None,
        "",
        "<div>x" * 20_000,
        "<table><td>" * 5000 + "x",
        "<p>x" * 100_000,
        None,
    ]
    pages_df = with_conflicting_columns(
        table(spark, enumerate(pages), "page_id bigint, html string")
    )
    texts = [
        text
        for _, text in collect_sorted_rows(
            pages_df.select("page_id", extract_visible_text("html"))
        )
    ]
    assert texts == [
        "",
        "",
        "\n".join("x" * 20_000),
        "x",
        "\n\n".join("x" * 100_000),
        "",
    ]
