"""Tests that articles are extracted from synthetic HTML pages in full and without boilerplate."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import documents, sort_rows, prose
from tests.support.compare import collect_tuples
from ticketmill.llm.datasets import read_table
from ticketmill.llm.pages.content import (
    extract_main_text,
    extract_page_text,
    smooth,
    two_means_threshold,
)


def sentence(seed, num_words):
    return " ".join(prose(seed, num_words).split())


BLOCKS = [
    "Headline",
    sentence(1, 60),
    "Short.",
    sentence(2, 45),
    "Part",
    sentence(3, 50),
    "End.",
]
ARTICLE = "<h1>{}</h1><p>{}</p><p>{}<p>{}</p><h2>{}</h2><p>{}</p><p>{}</p>".format(
    *BLOCKS
)
HEADLINE, BODY = ARTICLE.split("</h1>")
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{sentence(n, 4)}</a>' for n in range(8))
    + "</ul>"
)
NOTE = sentence("note", 9)
LONG = sentence("long", 250)
COMMENTS = "".join(
    f"<div class=r><b>Reader {n}</b><p>{sentence(n, 70)}</div>" for n in range(9)
)
TEASERS = "".join(
    f"<article><h2>Next</h2><p>{sentence(n, 45)}</article>" for n in range(4)
)
UNTITLED_ARTICLE = ARTICLE.replace("h1>", "h2>")


def with_subheading(markup):
    return ARTICLE.replace("<h2>", markup)


LAYOUTS = {
    "elements": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main>
        <article>{ARTICLE}</article><aside><p>{LONG}</p></aside></main><footer>{NOTE}</footer>""",
    "class names": f"""<div class="cookieBanner">{LONG}</div><div class="page has-sidebar">
        <div>{ARTICLE}</div><div id="side-bar"><p>{LONG}</p></div></div>""",
    "no hints": f"""<div>{LINKS}</div><div><span><b>{NOTE}</b></span></div><div>{ARTICLE}</div>
        <div>{LINKS}<div>{NOTE}</div></div>""",
    "unmarked neighbours": f"<div>{LONG}</div><div>{ARTICLE}</div><div>{NOTE}</div>",
    "unmarked comments": f"<div class=p>{ARTICLE}</div><div class=q>{COMMENTS}</div>",
    "tables": f"<table><tr><td>{LINKS}<td>{ARTICLE}<tr><td><i>{NOTE}</i></table>",
    "long comments": f"""<article>{ARTICLE}
        <section id="comments"><article><p>{LONG}</p></article></section></article>""",
    "interruptions": f"""<article><header>{HEADLINE}</h1></header><div class="ad">{LONG}</div>
        {BODY}<form><label>{NOTE}</label></form>{LINKS}<p hidden>{NOTE}</p></article>""",
    "page in a form": f"<form><nav>{LINKS}</nav><div>{ARTICLE}</div><button>Send</button></form>",
    "headline apart": f"""{LINKS}<div class="post-header">{HEADLINE}</h1></div><div>{BODY}</div>
        <div><b>{NOTE}</b></div>""",
    "sections": f"""{LINKS}<div><section>{ARTICLE.replace("<h2>", "</section><section><h2>")}
        </section></div><div><i>{NOTE}</i></div>""",
    "cut off": f'<nav>{LINKS}</nav><![if old]><article>{ARTICLE}<a href="/unfinis',
    "inline adverts": f"""<article>{with_subheading(f"<span class=ad><span>{NOTE}</span>!<h2>")}
        <ins class="adsbygoogle">{NOTE}</ins> <a class="share" href="/">Share</a></article>""",
    "a longer comment": f"""<main><article>{ARTICLE}</article>
        <section><h2>Comments</h2><article><p>{LONG}<p>{LONG}</article></section></main>""",
    "comments in main": f"<main><div>{ARTICLE}</div><div><h3>9 Comments</h3>{COMMENTS}</div></main>",
    "comments in the article": f"<article>{ARTICLE}<h2>Reader comments</h2>{COMMENTS}</article>",
    "bare comments": f"<div>{ARTICLE}</div><div><h3>Replies (2)</h3><p>{LONG}<p>{LONG}</div>",
    "teasers": f"<main>{TEASERS}<article>{ARTICLE}</article>{TEASERS}</main>",
    "wrapper, no headline": f"""{LINKS}<div class="content-sidebar-wrap">
        <article>{UNTITLED_ARTICLE}</article><aside>{NOTE}</aside></div>""",
    "comments, no headline": f"""<div>{UNTITLED_ARTICLE}</div>
        <div id="comments"><article><p>{LONG}<p>{LONG}</article></div>""",
    "form, no headline": f"<form><nav>{LINKS}</nav><main>{UNTITLED_ARTICLE}</main></form>",
    "headline over a wrapper": f"""{HEADLINE}</h1>
        <div class="layout sidebar-right"><main>{BODY}</main><aside>{NOTE}</aside></div>""",
    "named subheading": f"<div>{with_subheading('<h2 class=part-header id=side-effects>')}</div>",
    "own elements": f"""<site-header>{NOTE}</site-header><cookie-banner>{LONG}</cookie-banner>
        {ARTICLE}<site-footer>{NOTE}</site-footer>""",
    "unclosed header": f"<header>{LINKS}<main>{ARTICLE}</main>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = '<head><title>Title</title><style>p{}</style><script>x="<p>code</p>"</script></head>'
    assert (
        extract_page_text(f"<html>{head}<body><!-- remark -->{LAYOUTS[layout]}").split(
            "\n"
        )
        == BLOCKS
    )


def test_keeps_content_that_resembles_boilerplate():
    page = f"""<article><h1>Syntax</h1><p>{NOTE}</p><h2>Comments</h2>
        <pre><span class="comment"># note</span></pre>
        <div>See <span class="related">this</span> <my-term>word</my-term>.</div>
        <h2>Strings</h2><p>{LONG}</p></article>"""
    expected = ["Syntax", NOTE, "Comments", "# note", "See this word.", "Strings", LONG]
    assert extract_page_text(page).split("\n") == expected


def test_normalizes_entities_inline_markup_and_whitespace():
    page = "<p> Caf&eacute; &amp;amp;\n\t<b>b</b>old&nbsp;&#x41;<br><a href=x>link</a>&lt;p&gt; "
    assert extract_page_text(page) == "Café &amp; bold A link<p>"


TAGS = "html body main article div p a h1 h2 li tr td nav form script svg header ad-slot".split()
HTML_FRAGMENTS = [
    "text ",
    "<",
    "<!",
    "<![",
    "<?",
    "-->",
    "<br/>",
    "<b hidden>",
    "&",
    "&#" + "9" * 5000,
]


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            HTML_FRAGMENTS + [f"<{end}{tag}>" for tag in TAGS for end in ("", "/")]
        )
    )
)
def test_malformed_html_yields_trimmed_lines(fragments):
    lines = extract_page_text("word".join(fragments)).splitlines()
    assert all(line and line == " ".join(line.split()) for line in lines)


def test_smoothing_preserves_constants_and_threshold_separates_clusters():
    assert smooth(np.full(3, 5.0), deviation=2) == pytest.approx([5, 5, 5])
    assert two_means_threshold(np.array([1, 100, 3, 2, 104])) == 52


def test_extracts_article_blocks_from_generated_pages(spark, data_dirs):
    for page in extract_main_text(
        read_table(spark, data_dirs["medium"], "pages")
    ).collect():
        blocks = re.split(
            "<[^>]+>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        expected = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        assert (page.text, page.n_chars) == (expected, len(expected))


def test_handles_edge_case_pages(small_blocks):
    deeply_nested = "<div>" * 5000 + f"<p>{NOTE}" * 5000
    cases = [
        (1, None, ""),
        (2, "", ""),
        (3, f"<nav>{NOTE}</nav>{LINKS}", ""),
        (None, "plain \U0001f600 text", "plain \U0001f600 text"),
        (4, "</p></div><p>tie<p>tie", "tie\ntie"),
        (4, "</p></div><p>tie<p>tie", "tie\ntie"),
        (5, deeply_nested, "\n".join([NOTE] * 5000)),
    ]
    pages = documents(small_blocks, [case[:2] for case in cases], "html").selectExpr(
        "*", "1 AS text", "'old' AS n_chars"
    )
    expected = sort_rows((page_id, text, len(text)) for page_id, _, text in cases)
    assert (
        collect_tuples(extract_main_text(pages), "doc_id", "text", "n_chars")
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(documents(spark, [], "html")).collect() == []
