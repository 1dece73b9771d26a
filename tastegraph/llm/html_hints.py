"""Content and boilerplate hints from tags, class names, ids and headings. Hints adjust scores but remove nothing."""

import itertools
import re
from collections import Counter, defaultdict
from dataclasses import dataclass

from tastegraph.llm.html_tree import HEADING_TAGS, PARAGRAPH_TAGS, Element, Page

# Multipliers applied to an element's points.
TOPICAL_WEIGHT = 0.5
AMBIGUOUS_WEIGHT = 0.3
BOILERPLATE_WEIGHT = 0.1
EXCLUDED_WEIGHT = 0.005

# Tags and ARIA roles that mark page regions outside the article.
LANDMARK_TAGS = frozenset("nav menu aside header footer dialog".split())
LANDMARK_ROLES = frozenset(
    "navigation menu menubar banner contentinfo complementary search dialog alert".split()
)

# Keywords in class names and ids that indicate article content, reader comments and other boilerplate.
CONTENT_WORDS = frozenset("article content entry main post story".split())
COMMENT_WORDS = frozenset(
    "comment comments commentlist reply replies respond response responses kommentar kommentare commentaire"
    " commentaires comentario comentarios comentários commenti reacties komentarze комментарии 评论 コメント"
    " disqus".split()
)
BOILERPLATE_WORDS = (COMMENT_WORDS - {"response"}) | frozenset(
    "ad ads adsense advert adverts advertisement advertising sponsor sponsored promo banner"
    " nav navbar navigation topnav menu breadcrumb breadcrumbs pagination pager toolbar topbar"
    " header masthead byline footer copyright sidebar aside widget related recommended share sharing social"
    " cookie cookies consent gdpr notice disclaimer popup modal newsletter subscribe signup login discussion".split()
)
# Boilerplate keywords that also appear in article section titles.
TOPIC_WORDS = frozenset("discussion related recommended responses".split())
# Class name prefixes that describe an element's state or topic rather than its role in the page.
QUALIFIERS = frozenset("has with without no is tag category".split())

NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
COMMENT_HEADING = re.compile(
    rf"((\d+|no|one|readers?'?|user) )?({'|'.join(sorted(COMMENT_WORDS))})( ?\(?\d+\)?)?"
)
POST_ARTICLE_HEADING = re.compile(
    r"(leave|add|post) a (comment|reply)|related (articles|posts|stories)|you (may|might) also like"
)

# Minimum number of siblings of the same kind to treat as posts in a thread.
MIN_THREAD_POSTS = 3

# A heading above this link density is treated as the title of another page.
TITLE_LINK_DENSITY = 0.8


@dataclass
class Hint:
    """An element's score multiplier and classification flags.

    ``has_headline`` marks the smallest element that contains both an ``h1`` and a paragraph.
    """

    weight: float = 1.0
    is_content: bool = False
    is_landmark: bool = False
    is_thread: bool = False
    has_headline: bool = False


def _tokenize_attribute(value: str | None) -> list[set[str]]:
    """Split each name in an attribute into lowercase words, skipping names that only describe state or topic."""
    names = (
        [word.lower() for word in NAME_WORD.findall(name)]
        for name in (value or "").split()
    )
    return [set(words) for words in names if QUALIFIERS.isdisjoint(words[:-1])]


def _is_heading_anchor(page: Page, element: Element) -> bool:
    """Return whether an element is a heading, or a section whose id just repeats its opening heading."""
    if element.tag != "section" or not element.chars:
        return element.tag in HEADING_TAGS
    first_block = page.blocks[element.start]
    id_words = set().union(*_tokenize_attribute(element.attributes.get("id")))
    return (
        first_block.element.tag in HEADING_TAGS
        and id_words
        == set().union(*_tokenize_attribute(first_block.text)) - COMMENT_WORDS
    )


def _compute_base_hint(page: Page, element: Element, follows_text: bool) -> Hint:
    """Derive a hint from tag, role, class and id. Comments follow articles, so their keywords count less before text."""
    tag = element.tag
    role = element.attributes.get("role")
    if tag in LANDMARK_TAGS or role in LANDMARK_ROLES:
        return Hint(EXCLUDED_WEIGHT, is_landmark=True)
    classes = _tokenize_attribute(element.attributes.get("class"))
    names = (
        classes
        if _is_heading_anchor(page, element)
        else classes + _tokenize_attribute(element.attributes.get("id"))
    )
    clean_words = {
        word for words in names if BOILERPLATE_WORDS.isdisjoint(words) for word in words
    }
    is_content = not CONTENT_WORDS.isdisjoint((tag, role, *clean_words))
    boilerplate_matches = BOILERPLATE_WORDS.intersection(
        word for words in names for word in words
    )
    if tag in HEADING_TAGS or tag in ("thead", "tr", "th"):
        boilerplate_matches -= {"header"}
    if not boilerplate_matches or tag == "body":
        return Hint(1.0, is_content)
    if boilerplate_matches <= TOPIC_WORDS and (
        tag == "section" or all(map(boilerplate_matches.isdisjoint, classes))
    ):
        return Hint(TOPICAL_WEIGHT, is_content)
    if "page" in clean_words or not CONTENT_WORDS.isdisjoint(clean_words):
        return Hint(AMBIGUOUS_WEIGHT, is_content)
    is_thread = bool(boilerplate_matches & COMMENT_WORDS)
    return Hint(
        EXCLUDED_WEIGHT if is_thread and follows_text else BOILERPLATE_WEIGHT,
        is_content,
        is_thread=is_thread,
    )


def _find_posts(nodes: list[Element]) -> list[Element]:
    """Return the containers of the most common kind, unwrapping single elements first. Empty if too few for a thread."""
    while len(nodes) == 1:
        nodes = nodes[0].children
    containers = [
        node
        for node in nodes
        if node.chars and (node.children or node.tag not in PARAGRAPH_TAGS)
    ]
    for kind, count in Counter(node.kind for node in containers).most_common(1):
        return [
            node
            for node in containers
            if node.kind == kind and count >= MIN_THREAD_POSTS
        ]
    return []


def _is_post_article_heading(
    page: Page, heading: Element, siblings: list[Element], in_article: bool
) -> bool:
    """Return whether a heading introduces reader comments or teasers.

    An article may have its own section titled "Comments". Outside an article, posts that each start with a byline are
    treated as a thread regardless of language.
    """
    heading_text = page.blocks[heading.start].text.lower().rstrip(": ")
    posts = _find_posts(siblings)
    if heading_text in COMMENT_WORDS:
        return bool(posts) or not in_article
    if COMMENT_HEADING.fullmatch(heading_text) or POST_ARTICLE_HEADING.fullmatch(
        heading_text
    ):
        return True
    first_blocks = [
        page.blocks[post.start]
        for post in posts
        if post.paragraphs and post.tag != "tr"
    ]
    num_bylines = sum(
        not block.is_paragraph and block.element.tag not in HEADING_TAGS
        for block in first_blocks
    )
    return not in_article and num_bylines >= MIN_THREAD_POSTS


def _split_by_heading(page: Page, parent: Element) -> list[list[Element]]:
    """Split an element's children into sections at each bare or wrapped heading, omitting ``h1`` sections."""
    sections = [[]]
    for child in parent.children:
        first_block = page.blocks[child.start] if child.chars else None
        if (
            first_block
            and first_block.element.tag in HEADING_TAGS
            and first_block.element.chars == child.chars
        ):
            sections.append([])
        sections[-1].append(child)
    return [
        section
        for section in sections[1:]
        if page.blocks[section[0].start].element.tag != "h1"
    ]


def _adjust_wrapper_hints(page: Page, hints: dict[Element, Hint]) -> None:
    """Adjust hints based on what an element contains: the ``main`` element, content in a form, or the headline."""
    main_ancestors = set()
    content_ancestors = set()
    headline_ancestors = set()
    for element in reversed(page.elements):
        hint = hints[element]
        if element.tag == "form" or element.attributes.get("role") == "form":
            hint.weight = min(
                hint.weight,
                (
                    AMBIGUOUS_WEIGHT
                    if element in content_ancestors
                    else BOILERPLATE_WEIGHT
                ),
            )
        if (
            element.tag == "main"
            or element.attributes.get("role") == "main"
            or element in main_ancestors
        ):
            hint.weight, hint.is_landmark = max(hint.weight, AMBIGUOUS_WEIGHT), False
            main_ancestors.add(element.parent)
        if hint.is_content or element in content_ancestors:
            content_ancestors.add(element.parent)
        if element.tag == "h1" or element in headline_ancestors:
            hint.has_headline = element.paragraphs > 0
            headline_ancestors.add(None if hint.has_headline else element.parent)


def _adjust_post_article_hints(page: Page, hints: dict[Element, Hint]) -> None:
    """Down-weight sections under comment or teaser headings, unless the heading starts the content."""
    articles = (
        element
        for element in page.elements
        if hints[element].has_headline or element.tag == "article"
    )
    article = next(
        (element for element in articles if element.paragraphs), page.elements[0]
    )
    content_start = {None: None}
    article_elements = {article}
    for element in page.elements:
        start = content_start[element] = (
            element.start
            if hints[element].is_content
            else content_start[element.parent]
        )
        article_elements.add(element if element.parent in article_elements else article)
        for heading, *siblings in _split_by_heading(page, element):
            in_article = start is not None and element in article_elements
            if heading.start > (start or 0) and _is_post_article_heading(
                page, heading, siblings, in_article
            ):
                for node in (heading, *siblings):
                    hints[node].weight = EXCLUDED_WEIGHT


def _find_linked_title_elements(page: Page) -> set[Element]:
    """Return the elements that contain a linked heading before any paragraph."""
    paragraphs_before = [
        0,
        *itertools.accumulate(block.is_paragraph for block in page.blocks),
    ]
    matches = set()
    for element in reversed(page.elements[1:]):
        has_linked_title = element in matches or (
            element.tag in HEADING_TAGS and element.link_density > TITLE_LINK_DENSITY
        )
        if (
            has_linked_title
            and paragraphs_before[element.parent.start]
            == paragraphs_before[element.start]
        ):
            matches.add(element.parent)
    return matches


def _adjust_teaser_hints(page: Page, hints: dict[Element, Hint]) -> None:
    """Down-weight teaser cards: elements marked as content that have a linked title and at most one paragraph.

    A short post may link its own title, so a single card is only ambiguous, while sibling cards count as boilerplate.
    """
    linked_title_elements = _find_linked_title_elements(page)
    card_elements = set()
    card_groups = defaultdict(list)
    for element in page.elements:
        hint = hints[element]
        if element.parent in card_elements:
            card_elements.add(element)
        elif (
            hint.is_content
            and element in linked_title_elements
            and element.paragraphs <= 1
            and not hint.has_headline
        ):
            card_elements.add(element)
            card_groups[element.outermost.parent, element.tag].append(hint)
    for cards in card_groups.values():
        for card in cards:
            card.weight = min(
                card.weight, BOILERPLATE_WEIGHT if len(cards) > 1 else AMBIGUOUS_WEIGHT
            )


def compute_page_hints(page: Page) -> dict[Element, Hint]:
    """Compute the hint for every element in the page."""
    first_paragraph_idx = next(
        (i for i, block in enumerate(page.blocks) if block.is_paragraph),
        len(page.blocks),
    )
    hints = {
        element: _compute_base_hint(page, element, element.start > first_paragraph_idx)
        for element in page.elements
    }
    _adjust_wrapper_hints(page, hints)
    _adjust_teaser_hints(page, hints)
    _adjust_post_article_hints(page, hints)
    return hints
