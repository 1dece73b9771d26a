"""Tests for HTML main-text extraction. All pages, notices and reader comments are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st

from tastegraph.llm import queries
from tastegraph.llm.html_extraction import (
    ScoredPage,
    extract_main_text,
    extract_article_text,
)
from tastegraph.llm.html_hints import BOILERPLATE_WORDS, compute_page_hints
from tastegraph.llm.html_tree import HEADING_TAGS, PROSE_TAGS, Page
from tests.llm.corpus import sample, table
from tests.support import get_data_dir, collect_sorted_rows

FIRST_PARAGRAPH = "The river rose in the night, and by morning the lower fields, the lane and the mill were under water."
SECOND_PARAGRAPH = "Nobody was hurt, although the miller, who had slept through it all, had to be fetched by boat."
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
COMMENT_HTML = "<p>Well, well, I remember, as a child, a far worse flood, which lasted, oh, for weeks, or even months.</p>"
TEASER_CARD_HTML = (
    f'<article><h3><a href="/other">Another flood</a></h3>{COMMENT_HTML}</article>'
)
MENU_HTML = (
    "<ul>"
    + "".join(
        f'<li><a href="/{n}">Section number {n}, with more</a>' for n in range(12)
    )
    + "</ul>"
)

BOILERPLATE_TEMPLATES = {
    "semantic": f"<header><h1>Gazette</h1></header><nav>{MENU_HTML}</nav><main>{{}}</main><aside>{COMMENT_HTML * 3}</aside>",
    "classes": f'<div id="cookieNotice">{COMMENT_HTML}</div><div>{{}}</div><div class="site-footer">{COMMENT_HTML}</div>',
    "no hints": f"<div>{MENU_HTML}</div><div>{{}}</div><div>Printed 2020</div>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{{}}<tr><td>Printed 2020</table>",
    "comments": f'<article>{{}}<section id="comments">{f"<article>{COMMENT_HTML * 2}</article>" * 9}</section></article>',
    "inner clutter": f'<article><p class="ad-slot">Buy!</p>{{}}{MENU_HTML}<form>{COMMENT_HTML}</form><p hidden>x</p></article>',
    "page in a form": "<form><article>{}</article><button>Send</button></form>",
    "qualified names": '<div class="has-sidebar"><article class="tag-social">{}</article></div>',
    "misnamed wrapper": f'<div class="sidebar-layout"><main>{{}}</main><div class="sidebar">{COMMENT_HTML}</div></div>',
    "article in a widget": f'<div class="widget"><div class="post-body">{{}}</div></div><div class="widget">{COMMENT_HTML}',
    "teaser in a sidebar": f'<div class="sidebar"><div class="post-body">{COMMENT_HTML * 3}</div></div><div>{{}}</div>',
    "counted comments": f"<article>{{}}<div><div><h3>3 Responses</h3></div>{COMMENT_HTML * 3}</div></article>",
    "unnamed comments": f"<div>{{}}</div><div><h2>Comments:</h2>{COMMENT_HTML * 9}</div>",
    "teasers": f"<main>{{}}<section><h2>You may also like</h2>{COMMENT_HTML}</section></main>",
    "state in a name": f'<article class="post comments-open">{{}}</article><div>{COMMENT_HTML}</div>',
    "layout in a name": f'<div class="page header-fixed"><article>{{}}</article><div class="ad">{COMMENT_HTML}</div></div>',
    "topic in a name": '<main><article class="post topic-social-media">{}</article></main><div>Printed 2020</div>',
    "whole page in a form": f'<form id="aspnetForm"><div>{MENU_HTML}</div><div id="content">{{}}</div></form>',
    "foreign comments": f"<div>{{}}</div><div><h3>Kommentare</h3>{COMMENT_HTML * 6}</div>",
    "comments after a heading": f"<div>{{}}</div><h3>6 comentarios</h3><div>{f'<div>{COMMENT_HTML}</div>' * 6}</div>",
    "comments in a frame": f"<main><article>{{}}</article><div><h2>Kommentare</h2>{COMMENT_HTML * 6}</div></main>",
    "signed comments": f"<div>{{}}</div><div><h3>Yorumlar</h3>{f'<div><b>Ada</b>{COMMENT_HTML}</div>' * 6}</div>",
    "thread in an article": f"<article>{{}}<h3>Kommentare</h3>{f'<div>{COMMENT_HTML}</div>' * 6}</article>",
    "related links": f'<article>{{}}<section id="related"><p><a href="/">A flood</a> and how it began.</section>',
    "cards in main": f"<main><div>{{}}</div><div>{TEASER_CARD_HTML * 2}</div></main>",
    "cards in a list": f"<div>{{}}</div><ul>{f'<li>{TEASER_CARD_HTML}' * 5}</ul>",
    "cards first": f"<div>{TEASER_CARD_HTML * 3}</div><div>{{}}</div>",
    "hosted comments": f'<div class="post">{{}}</div><div id="disqus_thread">{COMMENT_HTML * 6}</div>',
    "scripts": '<title>T</title><script>var t="</p><p>no"</script><style>p{{}}</style><!-- <p>no --><![if x]>{}',
}

EXTRACTION_CASES = {
    "references": (
        "<p>a &amp;amp; <b>b</b>c&nbsp;\n d &#x41;&eacute;<br>e<p>f",
        ["a &amp; bc d Aé e", "f"],
    ),
    "breaks": (
        "<div>one<br> <br>two<p>three</p>four</div>",
        ["one", "two", "three", "four"],
    ),
    "tiny": (
        f'<div class="ad">{COMMENT_HTML}</div><article><h1>A.</h1><p><b>B.<br></article><footer>C',
        ["A.", "B."],
    ),
    "headline": (
        f"<article><header><h1>T</h1>By A.</header><div>{ARTICLE_HTML * 9}</div><ul><li>x<li>y</ul></article>",
        ["T", *[FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 9, "x", "y"],
    ),
    "siblings": (
        f"<h1>T</h1><div>{ARTICLE_HTML * 4}</div><div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><p>End.</p>",
        ["T", *[FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 5, "End."],
    ),
    "links": (
        f'<article><h2 id="comments">T</h2>{ARTICLE_HTML}<p><a href="/">Source</a>',
        ["T", FIRST_PARAGRAPH, SECOND_PARAGRAPH, "Source"],
    ),
    "named": (
        f'<div class="story"><p>A.</p></div><div class="x"><p>{FIRST_PARAGRAPH}</p></div>',
        ["A."],
    ),
    "main": (
        f"<main><div>{ARTICLE_HTML}</div><table><tr><td>1<td>2</table></main><p>Bye.",
        [FIRST_PARAGRAPH, SECOND_PARAGRAPH, "1", "2"],
    ),
    "framed": (
        f'<div class="sidebar-right"><article><h1>T</h1>{ARTICLE_HTML}</article>{COMMENT_HTML}</div>',
        ["T", FIRST_PARAGRAPH, SECOND_PARAGRAPH],
    ),
    "code": (
        '<article><pre>x = 1 <span class="hljs-comment"># one</span></pre></article>',
        ["x = 1 # one"],
    ),
    "inner headers": (
        f'<article><h2 class="section-header">T</h2>{ARTICLE_HTML}<table><tr class="header"><th>A<tr><td>1</table></article>',
        ["T", FIRST_PARAGRAPH, SECOND_PARAGRAPH, "A", "1"],
    ),
    "own comments": (
        f"<article>{ARTICLE_HTML}<section><h2>Comments</h2><p>They begin with #.</section></article>",
        [FIRST_PARAGRAPH, SECOND_PARAGRAPH, "Comments", "They begin with #."],
    ),
    "odd headline": (
        f"<div>Gazette</div><article><h2>No comment</h2>{ARTICLE_HTML}</article>",
        ["No comment", FIRST_PARAGRAPH, SECOND_PARAGRAPH],
    ),
    "sections": (
        f'<article>{ARTICLE_HTML}<section id="discussion"><h2>T</h2><p>A.</section><section id="related-work">{ARTICLE_HTML}',
        [
            FIRST_PARAGRAPH,
            SECOND_PARAGRAPH,
            "T",
            "A.",
            FIRST_PARAGRAPH,
            SECOND_PARAGRAPH,
        ],
    ),
    "anchors": (
        f'<article>{ARTICLE_HTML}<section id="cookies"><h2>Cookies</h2><p>A.',
        [FIRST_PARAGRAPH, SECOND_PARAGRAPH, "Cookies", "A."],
    ),
    "lone paragraph": (
        f'<div class="layout share"><article><p>{FIRST_PARAGRAPH}</article></div>',
        [FIRST_PARAGRAPH],
    ),
    "shorter than its clutter": (
        f'<article><p>A.<div id="ad">{COMMENT_HTML}</div><div id="comments">{COMMENT_HTML * 6}',
        ["A."],
    ),
    "inline names": (
        '<p>See <a class="related-link" href="/">the mayor</a> for more',
        ["See the mayor for more"],
    ),
    "unlike wrappers": (
        f'<div class="story-lead"><p>{FIRST_PARAGRAPH}</div><div class="b"><div><p>{SECOND_PARAGRAPH}</div></div><div class="c"><p>{FIRST_PARAGRAPH}',
        [FIRST_PARAGRAPH, SECOND_PARAGRAPH, FIRST_PARAGRAPH],
    ),
    "misnamed body": (
        f'<article><p>By A.<div class="share">{ARTICLE_HTML * 2}</div>',
        ["By A.", *[FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 2],
    ),
    "titled parts": (
        f'<div class="part"><h2>T</h2><div>{ARTICLE_HTML}</div></div>' * 3,
        ["T", FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 3,
    ),
    "marked parts": (
        f'<section><h2>T</h2><div class="content">{ARTICLE_HTML}</div></section>' * 2,
        ["T", FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 2,
    ),
    "rows": (
        f'<div class="row"><div>{ARTICLE_HTML}</div><div class="ad">{COMMENT_HTML}</div></div>'
        * 2,
        [FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 2,
    ),
    "subsections": (
        f"<section><h2>A</h2><section><h3>B</h3><section>{ARTICLE_HTML * 3}</section></section><section><p>C.",
        ["A", "B", *[FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 3, "C."],
    ),
    "bare lead": (
        f"<div>{SECOND_PARAGRAPH}<div>{ARTICLE_HTML * 3}</div>Printed 2020</div>",
        [SECOND_PARAGRAPH, *[FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 3],
    ),
    "linked title": (
        f'<article><h2><a href="/self">T</a></h2><p>{FIRST_PARAGRAPH}</article><div>{TEASER_CARD_HTML * 2}</div>',
        ["T", FIRST_PARAGRAPH],
    ),
    "only an advert": (
        f'<div class="ad">{COMMENT_HTML}</div><article></article><footer>{COMMENT_HTML * 3}</footer>',
        [],
    ),
    "only teasers": (
        f'<div class="sidebar"><article><h3>T</h3>{COMMENT_HTML}</article></div>',
        [],
    ),
    "only comments": (
        f'<div class="widget"><div id="comments"><div class="post-body">{COMMENT_HTML}',
        [],
    ),
    "deep": ("<div>" * 20_000 + "deep", ["deep"]),
    "endless tag": ("<p>a &amp" + "<a " * 20_000, ["a &"]),
    "endless reference": (
        "<p>&#" + "9" * 5000 + "; &#xD800; a &amp",
        ["\ufffd \ufffd a &"],
    ),
    "no article": (f"<nav>{MENU_HTML}</nav><footer>{COMMENT_HTML}</footer>", []),
    "only links": (MENU_HTML, []),
}


@pytest.mark.parametrize("layout", BOILERPLATE_TEMPLATES)
def test_removes_boilerplate(layout):
    assert (
        extract_article_text(BOILERPLATE_TEMPLATES[layout].format(ARTICLE_HTML))
        == f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize("name", EXTRACTION_CASES)
def test_extracts_expected_blocks(name):
    page, expected_blocks = EXTRACTION_CASES[name]
    assert extract_article_text(page) == "\n\n".join(expected_blocks)


TAGS = "p div a b li ul td tr table article main form nav br h1 html body script span".split()
HTML_FRAGMENTS = [
    "<![",
    "<",
    "&#",
    "x, y. ",
    "<h2>2 replies</h2>",
    '<div class="widget">',
    '<b class="post-body">',
]


@trials(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [*(f"<{end}{tag}>" for tag in TAGS for end in ("", "/")), *HTML_FRAGMENTS]
        )
    )
)
def test_malformed_html_yields_whitespace_normalized_blocks(fragments):
    text = extract_article_text("".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


wrappers = st.lists(
    st.tuples(
        st.sampled_from(["div", "section", "article", "main", "form"]),
        st.sampled_from(["class", "id"]),
        st.sampled_from(["{}", "{}-open", "post {}", "site-{}"]),
        st.sampled_from(sorted(BOILERPLATE_WORDS)),
    ),
    max_size=4,
)


@trials(deadline=None, max_examples=500)
@given(wrappers)
def test_preserves_article_inside_wrappers_with_boilerplate_names(wrapper_specs):
    page = ARTICLE_HTML
    for tag, attribute, name_template, word in wrapper_specs:
        page = f'<{tag} {attribute}="{name_template.format(word)}">{page}</{tag}>'
    assert (
        extract_article_text(
            f"<nav>{MENU_HTML}</nav>{page}<footer>{COMMENT_HTML * 2}</footer>"
        )
        == f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
    )


def reference_element_scores(page: Page) -> list[float]:
    hints = compute_page_hints(page)

    def iter_weighted_blocks(element):
        yield from ((1, block) for block in page.blocks if block.element is element)
        for prose_child in (
            child for child in element.children if child.tag in PROSE_TAGS
        ):
            yield from (
                (hints[prose_child].weight * weight, block)
                for weight, block in iter_weighted_blocks(prose_child)
            )

    def compute_content_score(element, depth_weights):
        texts = (
            []
            if element.tag in PROSE_TAGS
            else [
                (weight, block.text) for weight, block in iter_weighted_blocks(element)
            ]
        )
        block_scores = [
            weight
            * (min(len(text) / 25, 1) + min(len(text) / 100, 3) + text.count(","))
            for weight, text in texts
        ]
        eligible_children = [
            child
            for child in element.children
            if depth_weights[1:] and hints[child].weight > 0.1
        ]
        return depth_weights[0] * sum(block_scores) + sum(
            hints[child].weight * compute_content_score(child, depth_weights[1:])
            for child in eligible_children
        )

    def iter_scores(element, cumulative_weight, container_tag):
        cumulative_weight *= hints[element].weight * (
            8 if hints[element].has_headline else 1
        )
        container_tag = (
            element.tag if element.tag in ("article", "main") else container_tag
        )
        body_text_tags = (
            element.tag not in PROSE_TAGS
            and {b.element.tag for _, b in iter_weighted_blocks(element)} - HEADING_TAGS
        )
        bonus = {"article": 50, "main": 25}.get(
            container_tag, 25 * hints[element].is_content
        )
        raw_score = compute_content_score(
            element, [1, 1 / 2, 1 / 6, 1 / 9, 1 / 12]
        ) + bonus * bool(body_text_tags)
        yield raw_score * (1 - element.link_density) * cumulative_weight
        for child in element.children:
            yield from iter_scores(child, cumulative_weight, container_tag)

    return list(iter_scores(page.elements[0], 1, None))


@trials(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                *(f"<{end}{tag}>" for tag in TAGS for end in ("", "/")),
                *HTML_FRAGMENTS[3:],
                ARTICLE_HTML,
                MENU_HTML,
            ]
        )
    )
)
def test_scores_match_recursive_reference(fragments):
    scored_page = ScoredPage(page := Page("".join(fragments)))
    assert [*map(scored_page.score, page.elements)] == pytest.approx(
        reference_element_scores(page)
    )


def test_matches_reference_on_sample_pages(spark):
    expected = []
    for page_id, url, page in sample("pages", "page_id", "url", "html"):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        block_texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, block_texts))
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(
        queries.page_texts(spark, get_data_dir("sf0.01"))
    ) == sorted(expected)


def test_handles_edge_case_rows_and_empty_table(spark):
    schema = "page_id bigint, url string, html string"
    long_page_row = (3, "u", ARTICLE_HTML * 5000)
    rows = [
        (None, None, "plain"),
        (1, "u", None),
        (2, "u", ""),
        long_page_row,
        long_page_row,
    ]
    expected_texts = [
        "plain",
        "",
        "",
        *["\n\n".join([FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 5000)] * 2,
    ]
    assert collect_sorted_rows(extract_main_text(table(spark, rows, schema))) == [
        (*row[:2], text) for row, text in zip(rows, expected_texts)
    ]
    assert collect_sorted_rows(extract_main_text(table(spark, [], schema))) == []
