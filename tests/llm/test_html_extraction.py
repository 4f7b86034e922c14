"""Tests for HTML main text extraction. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabulark.llm.html_extraction import composite_density, extract_main_text, main_text
from tabulark.llm.html_tokens import TagToken, tokens
from tabulark.llm.html_tree import parse_blocks
from tabulark.llm.queries import html_extraction
from tests.support import assert_rows_equal, make_df

ARTICLE_BLOCKS = [
    "The title",
    "A first paragraph that goes on. " * 6 + "End.",
    "Short.",
    "And a long last one. " * 5 + "End.",
]
TITLE = f"<h1>{ARTICLE_BLOCKS[0]}</h1>"
BODY = "".join(f"<p>{block}</p>" for block in ARTICLE_BLOCKS[1:])
NAV_LINKS_HTML = "<ul>" + '<li><a href="/x">Another page</a></li>' * 6 + "</ul>"
COMMENT_HTML = "<p>" + "What a reader had to say about it. " * 30 + "</p>"
COMMENT_THREAD_HTML = f"<div><b>A reader, yesterday</b>{COMMENT_HTML}</div>" * 5


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{NAV_LINKS_HTML}</div><div>We use cookies here.</div><div>{TITLE}{BODY}</div><div>{NAV_LINKS_HTML}(c) Someone</div>",
        f"<header><h1>Site</h1></header><article><header>{TITLE}</header><div>{BODY}</div></article><footer>x</footer>",
        f'<main><article>{TITLE}{BODY}</article><section id="comments">{COMMENT_HTML * 4}</section></main>',
        f'<div class="page has-sidebar"><div>{TITLE}<div class="c1">{BODY}</div></div><aside>{COMMENT_HTML}</aside></div>',
        f"<form><table><tr><td>{NAV_LINKS_HTML}<td>{TITLE}{BODY}</table></form>",
        f'<article>{TITLE}<div class="adSlot">Buy!</div>{BODY}<div>{NAV_LINKS_HTML}</div><form>Write to us</form></article>',
        f'<div>{TITLE}<p hidden>no</p><script>a = "</p><p>no"</script>{BODY}<noscript><p>no</p></noscript></div>',
        f'{NAV_LINKS_HTML}<div>{TITLE}<div class="t"><p>{ARTICLE_BLOCKS[1]}<p>{ARTICLE_BLOCKS[2]}</div>{NAV_LINKS_HTML}<div class="t">{ARTICLE_BLOCKS[3]}</div>',
        f"<html><head><title>no</title><body>{TITLE}{BODY}",
        f"{NAV_LINKS_HTML}<div>{TITLE}<div><p>{ARTICLE_BLOCKS[1]}</div><h2>{ARTICLE_BLOCKS[2]}</h2><div><div><p>{ARTICLE_BLOCKS[3]}</div></div></div>",
    ],
    ids="plain headers comments wrapper form inner_boxes hidden two_parts bare unnamed_parts".split(),
)
def test_extracts_article_across_layouts(page):
    assert main_text(page).split("\n\n") == ARTICLE_BLOCKS


@pytest.mark.parametrize(
    "page",
    [
        f"<article>{TITLE}{BODY}</article><div>{COMMENT_HTML * 6}</div>",
        f"<main>{TITLE}{BODY}</main><div>{COMMENT_HTML * 6}</div>",
        f"<div>{TITLE}{BODY}</div><div>{COMMENT_THREAD_HTML}</div>",
        f"<main><div>{TITLE}{BODY}</div><div><h3>What you say</h3>{COMMENT_THREAD_HTML}</div></main>",
        f"<div>{TITLE}{BODY}<div><h3>Kommentare (6)</h3>{COMMENT_HTML * 6}</div></div>",
        f"<article>{TITLE}{BODY}<section>{f'<article>{COMMENT_HTML}</article>' * 3}</section></article>",
        f'<div>{TITLE}{BODY}<div itemprop="comment">{COMMENT_HTML}</div></div>',
        f'<div>{TITLE}{BODY}</div><div id="comments"><article>{COMMENT_HTML * 6}</article></div>',
    ],
    ids="beside_article beside_main thread thread_in_main announced nested_articles microdata one_long_post".split(),
)
def test_excludes_comments_longer_than_article(page):
    assert main_text(NAV_LINKS_HTML + page).split("\n\n") == ARTICLE_BLOCKS


@pytest.mark.parametrize(
    "furniture",
    [
        f'<div class="cookiebar">{COMMENT_HTML}</div>',
        f'<div id="usercomments">{COMMENT_HTML}</div>',
        f'<div class="side-bar">{COMMENT_HTML}</div>',
        "<cookie-banner><p>We use cookies here.</cookie-banner>",
        "<label>Your address</label><input>",
    ],
    ids="cookiebar usercomments side_bar custom_element label".split(),
)
def test_removes_boilerplate_across_naming_variants(furniture):
    page = f'<app-sidebar-layout><div>{TITLE}{furniture}<div class="commentary">{BODY}</div></div></app-sidebar-layout>'
    assert main_text(page).split("\n\n") == ARTICLE_BLOCKS


def test_excludes_long_unlabelled_sidebar_before_article():
    assert (
        main_text(
            f"<div><h3>About us</h3>{COMMENT_HTML * 3}</div><div>{TITLE}{BODY}</div>"
        ).split("\n\n")
        == ARTICLE_BLOCKS
    )


def test_separates_article_without_paragraph_tags_from_footer():
    page = f"{NAV_LINKS_HTML}<div>{TITLE}{'<br>'.join(ARTICLE_BLOCKS[1:])}</div><div>(c) Someone</div>"
    assert main_text(page).split("\n\n") == [
        ARTICLE_BLOCKS[0],
        " ".join(ARTICLE_BLOCKS[1:]),
    ]


def test_interview_inside_article_is_not_treated_as_comment_thread():
    assert (
        main_text(
            f"<article>{TITLE}{BODY}<div>{COMMENT_THREAD_HTML}</div></article>"
        ).count("A reader, yesterday")
        == 5
    )


@pytest.mark.parametrize(
    "layout",
    [
        '<article class="post comments-open">{}</article><footer>x</footer>',
        '<header><h1>Site</h1></header><div class="content-sidebar-wrap"><article>{}</article><aside>x</aside></div>',
        "<form>" + NAV_LINKS_HTML + "<div>{}</div></form>",
    ],
    ids=["article", "wrapper", "form"],
)
def test_keeps_wrapper_with_boilerplate_name_and_no_h1(layout):
    assert (
        main_text(layout.format(f"<h2>{ARTICLE_BLOCKS[0]}</h2>{BODY}")).split("\n\n")
        == ARTICLE_BLOCKS
    )


def test_excludes_notices_around_short_article():
    notices = "<div>Please accept our terms before you go on reading.</div>" * 4
    assert (
        main_text(
            f"{NAV_LINKS_HTML}{notices}<div>{TITLE}<p>{ARTICLE_BLOCKS[3]}</div>{notices}"
        )
        == f"{ARTICLE_BLOCKS[0]}\n\n{ARTICLE_BLOCKS[3]}"
    )


def test_decodes_entities_and_joins_text_across_inline_markup():
    page = '<article><p> a&amp;b\n\t<b>bo</b>ld &#233;<br>next <a href="/">link</a><p><i>open<![x]><li>item</article>'
    assert main_text(page) == "a&b bold é next link\n\nopen\n\nitem"


def test_handles_misleading_attributes_and_invalid_character_references():
    page = f'<h2 id="related-work">Related</h2><pre>x <span class="comment"># y</span></pre><p>&#{"9" * 5000};'
    assert main_text(page) == "Related\n\nx # y\n\n\N{REPLACEMENT CHARACTER}"


def test_tokenizes_tags_like_a_browser():
    page = """<!DOCTYPE x><A HREF=/a/ title='1 > 0' Title=no hidden>1 < 2 &lt; 3</a ><!--><!-- <p> --><svg/>"""
    page += "<a href=/b/><script>'<p></scripts>'</SCRIPT>end"
    assert list(tokens(page)) == [
        *(
            TagToken("a", {"href": "/a/", "title": "1 > 0", "hidden": ""}),
            "1 < 2 < 3",
            TagToken("a", None),
        ),
        *(
            TagToken("svg", {}),
            TagToken("svg", None),
            TagToken("a", {"href": "/b/"}),
            TagToken("script", {}),
            TagToken("script", None),
            "end",
        ),
    ]


@pytest.mark.parametrize(
    "unfinished", ["<a ", "<!--", "<a b='", "</", "<![", "<?", "<a b= ", "<script>"]
)
def test_parses_repeated_unterminated_markup_in_one_pass(unfinished):
    assert main_text("<p>The text" + unfinished * 200_000) == "The text"


@pytest.mark.parametrize("opening", ["<font>", "<span>", '<a href="/">'])
def test_misnested_inline_end_tag_does_not_truncate_article(opening):
    body = BODY.replace("first", f"first</{opening.strip('<>').split()[0]}>", 1)
    assert (
        main_text(
            f"{opening}<article>{TITLE}{body}</article><div>(c) Someone</div>"
        ).split("\n\n")
        == ARTICLE_BLOCKS
    )


def test_links_lower_composite_density():
    nodes = parse_blocks(
        '<p>twelve chars</p><p><a href="/">twelve</a> chars</p><p><a href="/">twelve chars</a></p>'
    )
    plain, mixed, linked = (
        composite_density(node, nodes[0]) for node in nodes if node.tag == "p"
    )
    assert plain > mixed > linked == 0


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert main_text("<div><span>" * 20_000 + "deep") == "deep"
    assert main_text("<p>some words" * 30_000) == "\n\n".join(["some words"] * 30_000)


@settings(max_examples=400)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <td> <h1> </div> <div> <nav> <svg> </a> <!-- <![ &# x < ".split(
                " "
            )
        )
    )
)
def test_handles_malformed_markup(fragments):
    assert "\n\n\n" not in main_text(
        "<a href=x>".join(fragments[:2]) + "".join(fragments[2:])
    )


def test_preserves_edge_case_rows_and_overwrites_output_column(spark):
    rows = [(None, 1), ("", 2), (f"<nav>{NAV_LINKS_HTML}</nav>", 3), ("x", 4), ("x", 4)]
    result_df = extract_main_text(make_df(spark, "html string, text int", *rows))
    assert_rows_equal(
        result_df, [(page, "x" if page == "x" else "") for page, _ in rows]
    )


def test_html_extraction_query_returns_exact_article_text(spark, data_dir, table):
    expected = []
    for page in table("pages").itertuples():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert_rows_equal(html_extraction(spark, data_dir), expected)
