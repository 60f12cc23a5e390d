"""Tests for main-text extraction on hand-written pages, with and without markup hints."""

import math
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelworks.llm.extraction import composite_density, extract_main_text, main_text
from tests.llm.samples import (
    PAGE_SCHEMA,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support.comparing import assert_rows_equal

ONE, TWO, THREE = (generate_text(seed, 70) for seed in range(3))
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}</p><p>Short.</p><p>{TWO}</p>"
ARTICLE_TEXT = f"Title {ONE} Short. {TWO}"
LINKS_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
COMMENT_HTML = f'<div><a href="/u">reader</a><p>{generate_text(5, 15)}</p></div>'

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article>
        <section><p>{THREE * 4}</p></section></main><aside>{THREE}</aside><footer>c</footer>""",
    "no hints": f"""<div>{LINKS_HTML}</div><div>We use cookies on this site.</div><div><div>{ARTICLE_HTML}</div>
        <div>{LINKS_HTML}<p>About us</p></div></div><div>{COMMENT_HTML * 5}</div><div>Imprint</div>""",
    "class names": f"""<div class="page has-sidebar"><div id="content">{ARTICLE_HTML}
        <div class="shareBar">Share</div><div id="comments"><p>{THREE * 3}</p></div></div></div>""",
    "furniture within": f"""<article><header><h1>Title</h1></header><p>{ONE}</p>
        <div class="ad-slot">Buy</div><p>Short.<script>var p = "</p>";</script></p>{LINKS_HTML}
        <form><label>Mail</label><input></form><p hidden>No</p><div role="dialog">Accept</div>
        <p>{TWO}</p><footer>Tags</footer></article>""",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<td>Weather</table>",
    "one form": f"<form><div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div></form>",
    "sections": f"""<div>{LINKS_HTML}</div><div><h1>Title</h1><section><p>{ONE}</p></section>
        <section><p>Short.</p></section><section><p>{TWO}</p></section></div><div>Imprint</div>""",
    "cut in two": f"""<div>{LINKS_HTML}</div><div><div class="t"><h1>Title</h1><p>{ONE}</p></div></div>
        <div>{LINKS_HTML}</div><div><div class="t"><p>Short.</p><p>{TWO}</p></div></div>""",
    "plain parts": f"""<div>{LINKS_HTML}</div><div><h1>Title</h1><div><p>{ONE}</p></div><p>Short.</p>
        <div><p>{TWO}</p></div><div>{COMMENT_HTML * 3}</div></div><div><p>Imprint</p></div>""",
    "long remark": f"<div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div><div><p>{THREE * 3}</p></div></div>",
    "only teasers are articles": f"<div>{ARTICLE_HTML}</div><div><article>{THREE}</article></div>",
    "teasers": f"<article><p>Teaser</p></article><article>{ARTICLE_HTML}</article><article>More</article>",
    "unclosed": f"<title>T</title><nav>{LINKS_HTML}</nav><article><h1>Title</h2><p><b>{ONE}<br><p>Short."
    f"<p>{TWO}",
    "bare": ARTICLE_HTML,
    "loose": f"<div>We use cookies.</div>{LINKS_HTML}{ARTICLE_HTML}<div><p>Imprint</p></div>",
    "lesser headline": f'<div class="with-sidebar">{ARTICLE_HTML.replace("h1>", "h2>")}</div>',
    "tagged": f'<article class="tag-social">{ARTICLE_HTML}</article><p class="comment">{THREE * 9}</p>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert main_text(LAYOUTS[layout]) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<p>a&amp;b &lt;i&gt; &#233;&#x1F600;&nbsp;&copy; &amp;lt;</p>",
            "a&b <i> é😀 © &lt;",
        ),
        (
            "<p>un<b>bro</b>ken <a href=x>link</a>.</p><p> x\n\ty </p>",
            "unbroken link. x y",
        ),
        ("<div>a<p>b</p>c<br>d<!-- e --></div>", "a b c d"),
        (
            "<article><p><a href=x>All</a> <a href=y>links</a></p><p>b</p></article>",
            "All links b",
        ),
        (
            "<div><p>a<table><tr><td>long cell<td>b</table><ul><li>c<li>d</div>",
            "a long cell b c d",
        ),
        ("plain text", "plain text"),
        ("<p>a<![if x]>b<![nonsense]>&#" + "9" * 5000 + ";</p>", "ab\ufffd"),
        ("<nav>menu</nav><script>x</script>", ""),
        ("<div>" * 20_000 + "deep", "deep"),
        ('<p>1 < 2 <a href="/cut', "1 < 2"),
        ("<p>a<!-- never closed <p>b", "a"),
        (
            '<pre><code>x <span class="hljs-comment"># why</span></code></pre>',
            "x # why",
        ),
        (
            '<article><p>a<table><tr class="header"><th>b<tr><td>c</table></article>',
            "a b c",
        ),
    ],
    ids=range(13),
)
def test_text_is_decoded_and_joined(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize(
    "start, repeated",
    [
        ("<ul><li><ul>", ["<b>", "<li>x</li>"]),
        ("<a href=x><div>", ["<b>", "<a href=y>x</a>"]),
        ("", ["<div><p>some words</p>", "</div>", "<div><p>some words</p>"]),
        ("<p>x", ["<a "]),
        ("<p>x", ["<!-- x>"]),
    ],
    ids=range(5),
)
def test_pathological_markup_does_not_take_quadratic_time(start, repeated):
    start_time = time.thread_time()
    main_text(start + "".join(fragment * 20_000 for fragment in repeated))
    assert time.thread_time() - start_time < 10


def test_links_reduce_composite_density():
    log_base = math.log(100 / 80 * 20 + 0.25 * 100 + math.e)
    assert composite_density(100, 4, 20, 2, 0.25) == pytest.approx(
        25 * math.log(5 * 2, log_base)
    )
    densities = [
        composite_density(100, 4, *links, 0.25) for links in [(0, 0), (20, 2), (100, 4)]
    ]
    assert densities == sorted(densities, reverse=True) and densities[-1] == 0


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <td> <li> <article> </article> <main> <a/href> </a> </body> <h1> <![ <!--"
            " <svg/> <section> </div> <div/class> &# x < >".split()
        )
    )
)
def test_malformed_markup_does_not_raise(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_returns_one_row_per_page(spark):
    long_html = f"<article>{f'<p>{ONE}</p>' * 5000}</article>"
    rows = [(1, "u", "<p>😀</p>", "😀")] * 2 + [
        (None, None, None, ""),
        (2, "v", "", ""),
    ]
    rows.append((3, "w", long_html, " ".join([ONE] * 5000)))
    result_df = extract_main_text(
        with_conflicting_columns(make_df(spark, PAGE_SCHEMA, rows))
    )
    assert_rows_equal(
        result_df, [(page_id, url, text, len(text)) for page_id, url, _, text in rows]
    )
    assert extract_main_text(make_df(spark, PAGE_SCHEMA, [])).collect() == []
