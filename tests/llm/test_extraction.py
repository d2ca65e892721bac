"""All pages in these tests are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyframe.llm import queries
from tallyframe.llm.extraction import LineBlockExtractor, extract_text
from tests.llm.samples import pages, random_text
from tests.support import assert_same_rows

ONE = random_text(1, 60)
TWO = random_text(2, 50)
OTHER = random_text(3, 70)
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{random_text(n, 6)}</a>' for n in range(9))
    + "</ul>"
)
NOTE = random_text(4, 25)
ARTICLE = f"<h1>Title</h1><p>{ONE}<p>Short.<p>{TWO}</p>"

LAYOUTS = {
    "no hints at all": f"<div><div>{MENU}</div></div><div>Sign in</div><div><div>{ARTICLE}</div></div><div>Imprint</div>",
    "a table": f"<table><tr><td>{MENU}<td>{ARTICLE}<td><a href='/'>{OTHER}</a></table>",
    "elements": f"<header>{OTHER}</header><main><article>{ARTICLE}</article><div>{OTHER}</div></main><aside>x</aside>",
    "class names": f'<div id="cookieNotice">{OTHER}</div><div>{ARTICLE}</div><div class="user-comments"><p>{OTHER}</div>',
    "an advert inside": f'<div><h1>Title</h1><p>{ONE}<div class="ad"><div>{OTHER}</div></div><p>Short.<p>{TWO}</div>',
    "a long interruption": f"<div><h1>Title</h1>{ONE}</div>{'<div><img></div>' * 5}<div>Short.<br>{TWO}</div>",
    "a misleading wrapper": f'<div class="with-sidebar"><main>{ARTICLE}</main><div class="sidebar">{OTHER}</div></div>',
    "a wrapper and no marks": f'<div class="page has-sidebar noAds"><div id="post-with-comments">{ARTICLE}</div></div>',
    "unnamed notices": f"<div><div>{NOTE}</div>\n<div>{ARTICLE}</div>\n<div>{NOTE}</div></div>",
    "the site's name": f"<div><h1><a href='/'>Site</a></h1>{NOTE}</div><div>{ARTICLE}</div>",
    "a headline set apart": f"<div>Hi</div><div><h1>Title</h1></div><div><div><p>{ONE}<p>Short.<p>{TWO}</div></div>",
    "a box per paragraph": f"<div><div><h1>Title</h1></div><div>{ONE}</div><div>Short.</div><div>{TWO}</div></div>",
    "a form around it all": f"<form>{ARTICLE}</form><form><p>{OTHER}</form>",
    "its own header": f"<article><header><h1>Title</h1>By me</header><p>{ONE}<p>Short.<p>{TWO}<footer>Tags</article>",
    "comments as articles": f'<article>{ARTICLE}<section id="comments"><article>{OTHER}</article></section></article>',
    "only teasers marked": f"<div><div>{ARTICLE}</div></div><article>Read this too</article>",
    "an unclosed advert": f'<div><p class="ad">{OTHER}{ARTICLE}</div>',
    "a tag as a class": f'<div class="post tag-cookies">{ARTICLE}</div>',
    "a wrapper named after its parts": f'<div>Hi</div><div class="content-sidebar-wrap"><div>{ARTICLE}</div></div>',
    "a wrapper named like furniture": f'<p>{NOTE}<div id="sidebar-wrap"><div class="widget">{ARTICLE}</div></div>',
    "a marked answer": f'<article>{ARTICLE}</article><section id="responses"><article>{OTHER}</article></section>',
    "an answer within the article": f"<article>{ARTICLE}<section><article>{OTHER}</article></section></article>",
    "an unnamed comment": f"<div>{ARTICLE}</div><div><p>{OTHER} {OTHER}</p></div>",
    "a comment with a portrait": f"<div>{ARTICLE}</div><div><div><img></div><div>{OTHER}</div></div>",
    "a site's name as a title": f"<div><h1>Site</h1></div>{MENU}<div>{ARTICLE}</div>",
    "a headline outside": f"<h1>Title</h1><article>{ONE}<p>Short.<p>{TWO}</article><article>{OTHER}</article>",
    "scripts": f'<script>a="</p>{OTHER}"</script><style>p{{}}</style><!-- <p>{OTHER} -->{ARTICLE}<script>"{OTHER}',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    page = f"<!DOCTYPE html><html><head><title>{OTHER}</title></head><body>{LAYOUTS[layout]}"
    assert LineBlockExtractor().main_text(page) == f"Title {ONE} Short. {TWO}"


def test_keeps_lead_paragraph_before_much_longer_body():
    body = random_text(5, 900)
    page = (
        f"<div><div><h1>Title</h1><p>{NOTE}</div></div><div><div><p>{body}</div></div>"
    )
    assert LineBlockExtractor().main_text(page) == f"Title {NOTE} {body}"


@pytest.mark.parametrize(
    "layout",
    [
        "<h1>Title</h1>{parts}",
        "<div>{note}</div><div><h1>Title</h1>{parts}</div><div>{note}</div>",
        "<div>{note}</div><div><div><h1>Title</h1></div>{parts}</div><div>{note}</div>",
        "<div>{note}</div><div><h1>Title</h1></div><div>{parts}</div><div>{note}</div>",
    ],
)
def test_keeps_short_paragraph_after_figure_and_drops_surrounding_notices(layout):
    body = random_text(5, 900)
    page = layout.format(
        note=NOTE, parts=f"<p>{body}</p><div><figure><img></figure></div><p>{TWO}</p>"
    )
    assert LineBlockExtractor().main_text(page) == f"Title {body} {TWO}"


@pytest.mark.parametrize("box", ["article", "div"])
@pytest.mark.parametrize(
    ("ending", "text"),
    [
        (
            f'<section id="related-work"><h2>Related</h2><p>{OTHER}</section>',
            f"Related {OTHER}",
        ),
        (
            '<pre><code>x <span class="hljs-comment"># why</span> <div class="comment"># so</div></pre>',
            "x # why # so",
        ),
        ("<div><figure><img></figure></div><p>The end.</p>", "The end."),
        (
            '<div><div><table><tr class="header"><th>a<tr><td>1</table></div></div><p>Fin.',
            "a 1 Fin.",
        ),
    ],
)
def test_keeps_article_content_that_is_short_or_named_like_boilerplate(
    box, ending, text
):
    page = f"<div>{NOTE}</div><{box}>{ARTICLE}{ending}</{box}><div>{NOTE}</div>"
    assert LineBlockExtractor().main_text(page) == f"Title {ONE} Short. {TWO} {text}"


@pytest.mark.parametrize(
    "box", ['article class="post category-social-media"', 'div class="sidebar"', "div"]
)
def test_extracts_article_without_h1(box):
    page = f"<div>{MENU}</div><{box}>{ARTICLE.replace('h1', 'h2')}</{box.split()[0]}><div>{MENU}</div><div>Imprint</div>"
    assert LineBlockExtractor().main_text(page) == f"Title {ONE} Short. {TWO}"


def extract_by_line_blocks(page):
    """Return the text between the empty line blocks around the headline, as a baseline that ignores class and ID hints."""
    page = re.sub(
        r"(?s)<(script|style|title|a)\b.*?</\1>|<!--.*?-->", "", page
    ).replace("\n", " ")
    page = re.sub(
        "</?(article|aside|div|footer|form|header|nav)[^>]*>",
        "\n" * 4,
        page.replace("<h1>", "\0"),
    )
    page = re.sub("<[^>]*>", "", re.sub("<(p|br|/h1)>", "\n", page))
    lines = [" ".join(html.unescape(line).split()) for line in page.split("\n")]
    gaps = [
        index
        for index in range(len(lines) + 1)
        if sum(map(len, lines[index : index + 3])) == 0
    ]
    title_index = next(index for index, line in enumerate(lines) if "\0" in line)
    start = max(gap for gap in gaps if gap < title_index)
    stop = min(gap for gap in gaps if gap > title_index)
    return " ".join(" ".join(lines[start:stop]).replace("\0", "").split())


def test_query_matches_line_block_baseline(spark, medium):
    expected = [
        (page.page_id, extract_by_line_blocks(page.html) if page.html else "")
        for page in medium["pages"]
    ]
    assert_same_rows(
        queries.main_text(spark, medium.path).select("page_id", "text"), expected
    )


def test_extracts_sample_pages_without_semantic_tags_or_attributes(medium):
    def strip_hints(page):
        return re.sub(
            r"<(/?)(article|aside|div|footer|header|nav)\b[^>]*>", r"<\1div>", page
        )

    extractor = LineBlockExtractor()
    html_pages = [page.html for page in medium["pages"] if page.html]
    assert sum(
        extractor.main_text(strip_hints(page)) == extractor.main_text(page)
        for page in html_pages
    ) > 0.97 * len(html_pages)


def test_splits_lines_at_gaps_and_flags_dense_segments():
    lengths = [9, 0, 0, 0, 5, 0, 90, 0, 0, 4, 0, 0, 0, 20, 0, 0, 0, 50, 50]
    assert list(LineBlockExtractor().between_dives(lengths)) == [
        (0, 1, False),
        (4, 10, True),
        (13, 14, False),
        (17, 19, True),
    ]


def test_handles_html_entities_whitespace_and_inline_tags():
    page = '<P title="a > b">caf&eacute;&#33; \n un<b>break</b>able &amp;lt; 1 < 2 <a href=/>link</a><br>&lt;p&gt; </P>'
    assert (
        LineBlockExtractor().main_text(page) == "café! unbreakable &lt; 1 < 2 link <p>"
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"' &;#x",
                "<p>",
                "</p>",
                "<li>",
                "<nav>",
                "<main>",
                "</div>",
                "<!--",
                "<h1>",
            ]
        )
    )
)
def test_malformed_html_yields_normalized_whitespace(fragments):
    text = LineBlockExtractor().main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_rows_and_empty_input(spark):
    cases = [
        (1, "u", None, ""),
        (2, None, "", ""),
        (None, "u", f"<nav>{ONE}</nav>", ""),
        *[(3, "u", "\U0001f600 bare", "\U0001f600 bare")] * 2,
        (4, "u", "<div>" * 20_000 + f"<p>{ONE}" * 2_000, " ".join([ONE] * 2_000)),
        (5, "u", f"<p>&#{'9' * 5000}; too large", "� too large"),
    ]
    actual = extract_text(pages(spark, [case[:3] for case in cases]))
    assert_same_rows(
        actual, [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    )
    assert extract_text(pages(spark, [])).isEmpty()


def test_query_extracts_article_element_text(spark, medium):
    def get_article_text(page):
        article_html = re.search(
            "<article>(.*)</article>", page or "<article></article>", re.DOTALL
        )[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    expected = [
        (page.page_id, page.url, text := get_article_text(page.html), len(text))
        for page in medium["pages"]
    ]
    assert_same_rows(queries.main_text(spark, medium.path), expected)
