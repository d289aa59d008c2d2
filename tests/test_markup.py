"""Tests for selecting elements from malformed HTML."""

import time

import pytest

from pictrawl.functions.markup import FIRST_TEXT, Document, Rule


@pytest.mark.parametrize(
    ("html", "rule", "expected"),
    [
        (
            "<IMG SRC=A><img src='b c'><img src = \"d>\"/>",
            Rule("img", "src"),
            ["A", "b c", "d>"],
        ),
        ("<img a='1' b=\"2\" c=3 d srcset=4 / e=''src=5>", Rule("img", "SRC"), ["5"]),
        ("<img><img src>", Rule("img", "src"), [None, ""]),
        ('<img data-src="a" alt="src=b" src="c" src="d">', Rule("img", "src"), ["c"]),
        (
            '<a href="?a&amp;b&copy=1&#47;&eacute;&lt">',
            Rule("a", "href"),
            ["?a&b&copy=1/é<"],
        ),
        (
            "<!-- <a id=1> --><script>'<a id=2></scrip'</SCRIPT ><!--><a id=3><!-- <a id=4>",
            Rule("a", "id"),
            ["3"],
        ),
        ('<b title="<!--"><a id=1><a id="2', Rule("a", "id"), ["1"]),
        (
            "<a class='x y' id=1><a class=xy id=2><a class=X id=3><a class=x id=4>",
            Rule("a.x", "id"),
            ["1", "4"],
        ),
        ("<a class='x y' id=1><a class=x id=2>", Rule('a[class="x"]', "id"), ["2"]),
        (
            "<a href=abc><a href=b><a href=ab>",
            Rule('[href*="b"][href^="a"][href$="c"]', "href"),
            ["abc"],
        ),
        ("<div><div><img src=1></div></div><img src=2>", Rule("div img", "src"), ["1"]),
        ("<div><b><img src=1></b><br><img src=2></div>", Rule("div>img", "src"), ["2"]),
        ("<ul><li>a<li>b<ul><li>c</ul></ul>d", Rule("ul > li"), ["a", "bc", "c"]),
        (
            "<table><tr><td>a<td><p>b<tr><td>c</table>d",
            Rule("tr > td"),
            ["a", "b", "c"],
        ),
        ("<article><p>a<h1>b</h2>c</article>", Rule("article > h1"), ["b"]),
        ("<div>a</span><b>b</div>c", Rule("div"), ["ab"]),
        ("<h1>a < b &amp; <i>c</i><!-- d -->", Rule("h1"), ["a < b & c"]),
        ("<title>a <b> &lt;</title>", Rule("title"), ["a <b> <"]),
        ("<script>a <b> &lt;</script>", Rule("script"), ["a <b> &lt;"]),
        ("<p><i></i><b>1</b>2</p><p></p>", Rule("p", FIRST_TEXT), ["1", None]),
        (
            "<p><b><img></b><img src=1></p><p><img src=2><p></p><img src=3>",
            Rule("p", "src", "img"),
            [None, "2", None],
        ),
        ("<div>" * 5000 + "<img src=1>", Rule("div div img", "src"), ["1"]),
        (
            "<svg><title/></svg><ul><li><img src=a.jpg>",
            Rule("ul > li img", "src"),
            ["a.jpg"],
        ),
        (
            "<SVG><style/><path d='M0/>'/></SVG><ul><li><img src=a.jpg>",
            Rule("ul > li img", "src"),
            ["a.jpg"],
        ),
        (
            "<svg><g id=1 /><g id=2></g></svg><a><svg/><g id=3></a>",
            Rule("svg > g", "id"),
            ["1", "2"],
        ),
        (
            "<svg></svg><script/><a id=1></script><div/><a id=2>",
            Rule("div > a", "id"),
            ["2"],
        ),
        (
            "<span><ul><li></span><img src=a.jpg></ul>",
            Rule("ul > li img", "src"),
            ["a.jpg"],
        ),
        (
            "<a><ul><li><img src=1></a><img src=2></ul><img src=3>",
            Rule("ul > li img", "src"),
            ["1", "2"],
        ),
        (
            "<a><ul><li><img src=1></a><img src=2></ul><img src=3>",
            Rule("a img", "src"),
            ["1"],
        ),
        (
            "<div><b><p></b></p><img src=1></div><img src=2>",
            Rule("div > img", "src"),
            ["1"],
        ),
        ("", Rule("a"), []),
    ],
    ids=lambda value: value[:40] if isinstance(value, str) else "",
)
def test_rule_extracts_expected_values(html, rule, expected):
    assert Document(html).values(rule) == expected


@pytest.mark.parametrize(
    "unit", ["<div>", "<span><div></b>", "<b><div></b>", "<ul><li>"]
)
def test_parse_time_is_linear_in_unclosed_tags(unit):
    def measure_cpu_seconds(n_repeats: int) -> float:
        start_time = time.process_time()
        assert Document(f"<main>{unit * n_repeats}<img src=1>").values(
            Rule("main img", "src")
        ) == ["1"]
        return time.process_time() - start_time

    assert measure_cpu_seconds(40_000) < 30 * measure_cpu_seconds(4000) + 0.2


@pytest.mark.parametrize(
    "selector", ["", "> a", "a >", "a, b", "a + b", "a:first-child", "a[href=x]"]
)
def test_rejects_unsupported_selectors(selector):
    with pytest.raises(ValueError, match="unsupported selector"):
        Rule(selector)
