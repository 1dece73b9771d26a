"""Extract the main text of web pages by scoring their DOM trees.

Each text block is scored by length and comma count, and its points propagate to its ancestors, decaying with distance.
A container's points are discounted by its link density and by the hints on it and its ancestors. The best container is
expanded to the article's root element and kept along with any siblings that continue the article. Class names and ids
only lower scores rather than remove elements, so an article is still extracted if its wrappers have misleading names.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tastegraph.llm.arrays import slice_batches, to_python_strings
from tastegraph.llm.html_hints import (
    BOILERPLATE_WEIGHT,
    TOPICAL_WEIGHT,
    compute_page_hints,
)
from tastegraph.llm.html_tree import (
    HEADING_TAGS,
    PROSE_TAGS,
    SENTENCE_ENDS,
    Block,
    Element,
    Page,
)

COMMAS = ",，、،"
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
FIRST_POINT_CHARS = 25
CHARS_PER_POINT = 100
MAX_LENGTH_POINTS = 3
CONTENT_POINTS = 25
HEADLINE_FACTOR = 8
SIBLING_SHARE = 0.2
MENU_LINK_DENSITY = 0.5

# Minimum discounted score needed to keep an element inside the article that has a boilerplate-like name.
MISNAMED_POINTS = 1.5


def score_block(text: str) -> float:
    """Score a text block: up to one base point, a capped length bonus, and one point per comma."""
    length_points = min(len(text) / FIRST_POINT_CHARS, 1) + min(
        len(text) / CHARS_PER_POINT, MAX_LENGTH_POINTS
    )
    return length_points + sum(map(text.count, COMMAS))


class _ElementContext(NamedTuple):
    """An element's inherited state: the cumulative product of hint weights, and the nearest ``article`` or ``main``.

    Inside boilerplate, a single paragraph is a teaser or an ad, so a candidate there needs ``least_paragraphs``.
    An ``article`` element that starts with body text rather than a teaser title lowers that minimum by one.
    """

    trust: float = 1.0
    article: Element | None = None
    least_paragraphs: float = 0


class ScoredPage:
    """A page with the accumulated ``points`` of each container. Points do not propagate out of boilerplate."""

    def __init__(self, page: Page):
        self.page = page
        self.hints = compute_page_hints(page)
        self.settings = {None: _ElementContext()}
        for element in page.elements:
            self.settings[element] = self._setting(element)
        self.points = defaultdict(float)
        self.holders = set()
        for element, text, _ in page.blocks:
            points = score_block(text)
            is_heading = element.tag in HEADING_TAGS
            while element.tag in PROSE_TAGS:
                points = points * self.hints[element].weight
                element = element.parent
            self.holders.add(None if is_heading else element)
            for ancestor_weight in ANCESTOR_WEIGHTS:
                self.points[element] += ancestor_weight * points
                if (
                    not element.parent
                    or (weight := self.hints[element].weight) <= BOILERPLATE_WEIGHT
                ):
                    break
                points, element = points * weight, element.parent

    def _setting(self, element: Element) -> _ElementContext:
        (weight, article, min_paragraphs), hint = (
            self.settings[element.parent],
            self.hints[element],
        )
        if hint.weight <= BOILERPLATE_WEIGHT:
            min_paragraphs = max(
                min_paragraphs, float("inf") if hint.is_landmark else 2
            )
        if (
            element.tag == "article"
            and element.paragraphs
            and self.page.blocks[element.start].is_paragraph
        ):
            min_paragraphs -= 1
        if hint.has_headline:
            weight = weight * HEADLINE_FACTOR
            min_paragraphs = 0
        article = element if element.tag in ("article", "main") else article
        return _ElementContext(weight * hint.weight, article, min_paragraphs)

    def bonus(self, element: Element) -> float:
        """Return the bonus for content markup. Only containers that hold text directly qualify, not page wrappers."""
        article = self.settings[element].article
        if element not in self.holders or not (
            article or self.hints[element].is_content
        ):
            return 0
        return CONTENT_POINTS * (2 if article and article.tag == "article" else 1)

    def score(self, element: Element) -> float:
        """Score how likely a container is to hold the article."""
        points = self.points.get(element, 0) + self.bonus(element)
        return points * (1 - element.link_density) * self.settings[element].trust

    def best(self) -> Element | None:
        """Return the highest-scoring eligible container, if any. Ties are broken by document order."""
        candidates = (
            element for element in self.page.elements if element in self.points
        )
        eligible = [
            element
            for element in candidates
            if element.paragraphs >= self.settings[element].least_paragraphs
        ]
        return max(filter(self.score, eligible), key=self.score, default=None)

    def peaks(self) -> dict[Element, float]:
        """Return the maximum points in each subtree, discounted by link density and the hint weights along the path."""
        max_points = defaultdict(float)
        for element in reversed(self.page.elements):
            own_points = self.points.get(element, 0) * (1 - element.link_density)
            max_points[element] = (
                max(max_points[element], own_points) * self.hints[element].weight
            )
            max_points[element.parent] = max(
                max_points[element.parent], max_points[element]
            )
        return max_points


class _Article:
    """A page's highest-scoring container, expanded to the root element (``top``) of its article."""

    def __init__(self, scored_page: ScoredPage, best: Element):
        self.scored = scored_page
        self.best = best
        self.peaks = scored_page.peaks()
        ancestors = [best]
        while ancestors[-1].parent:
            ancestors.append(ancestors[-1].parent)
        content_ancestors = (
            ancestor
            for ancestor in ancestors[: len(ANCESTOR_WEIGHTS)]
            if scored_page.bonus(ancestor)
        )
        top = (
            scored_page.settings[best].article
            or self._widened(next(content_ancestors, best))
        ).outermost
        self.top = top
        self.wrappers = set(ancestors[: ancestors.index(top) + 1])
        self.wrapper_kinds = {
            wrapper.kind for wrapper in self.wrappers if wrapper.attributes.get("class")
        }

    def _is_repeated(self, path: list[Element]) -> bool:
        """Return whether a sibling of ``path[0]`` has the same nested structure, ending in high-scoring text."""
        candidates = [
            sibling for sibling in path[0].parent.children if sibling is not path[0]
        ]
        for step in path:
            matches = [
                node
                for node in candidates
                if node.kind == step.kind
                and self.scored.hints[node].weight >= TOPICAL_WEIGHT
            ]
            candidates = [child for match in matches for child in match.children]
        return any(step.is_distinctive for step in path) and any(
            map(self._is_strong, matches)
        )

    def _is_strong(self, element: Element) -> bool:
        return (
            element.paragraphs > 0
            and self.peaks[element] >= SIBLING_SHARE * self.scored.points[self.best]
        )

    def _widened(self, container: Element) -> Element:
        """Expand a container to the outermost ancestor that spans further sections or rows of an unmarked article."""
        top, path = container, [container]
        while (
            (ancestor := path[0].parent)
            and ancestor.parent
            and len(path) <= len(ANCESTOR_WEIGHTS)
        ):
            is_subsection = ancestor.is_distinctive and ancestor.kind == path[0].kind
            path.insert(0, ancestor)
            if is_subsection or self._is_repeated(path):
                top = ancestor
        return top

    def is_continued_by(self, sibling: Element) -> bool:
        """Return whether a sibling of ``top`` continues the article."""
        is_boilerplate = (
            sibling.link_density >= MENU_LINK_DENSITY
            or self.scored.hints[sibling].weight < TOPICAL_WEIGHT
        )
        if is_boilerplate or not sibling.chars:
            return False
        has_high_score = self.top.paragraphs > 0 and self._is_strong(sibling)
        is_same_kind = sibling.kind == self.top.kind
        if self.scored.settings[self.best].article:
            return has_high_score and is_same_kind and sibling.tag == "article"
        if sibling.tag in PROSE_TAGS:
            first_text = self.scored.page.blocks[sibling.start].text
            return (
                sibling.tag in HEADING_TAGS
                or sibling.paragraphs > 0
                or first_text.endswith(SENTENCE_ENDS)
            )
        return has_high_score or (
            is_same_kind
            and (sibling.kind in self.wrapper_kinds or sibling.tag == "section")
        )

    def includes(self, child: Element) -> bool:
        """Return whether to keep a child of an included element. Likely boilerplate must outscore the adjacent text."""
        hint = self.scored.hints[child]
        if hint.weight < TOPICAL_WEIGHT and child.kind not in self.wrapper_kinds:
            threshold = max(
                self.scored.points[self.best],
                MISNAMED_POINTS * (self.best in self.scored.holders),
            )
            return (
                child.paragraphs > 0
                and not (hint.is_landmark or hint.is_thread)
                and self.peaks[child] >= threshold
            )
        is_menu = (
            child.tag in ("ul", "ol", "div", "section")
            and child.link_density > hint.weight**2 * MENU_LINK_DENSITY
        )
        return not is_menu or child.chars == child.parent.chars

    def elements(self) -> set[Element]:
        """Return the elements whose direct text is extracted. Only the headline is kept from the article's header."""
        siblings = self.top.parent.children if self.top.parent else []
        included = self.wrappers | set(filter(self.is_continued_by, siblings))
        for node in self.scored.page.elements[1:]:
            is_headline = (
                node.tag in HEADING_TAGS
                and "header" in " ".join(node.parent.kind)
                and node.parent.parent in included
            )
            if (node.parent in included and self.includes(node)) or (
                is_headline and self.scored.settings[node].article
            ):
                included.add(node)
        return included

    def blocks(self) -> Iterator[Block]:
        """Yield the included elements' blocks, plus unwrapped sibling paragraphs unless tags delimit the article."""
        included = self.elements()
        parent = None if self.scored.settings[self.best].article else self.top.parent
        for block in self.scored.page.blocks:
            is_sibling_text = (
                block.element is parent and self.top.paragraphs and block.is_paragraph
            )
            if block.element in included or (
                is_sibling_text
                and block.link_chars < MENU_LINK_DENSITY * len(block.text)
            ):
                yield block


def extract_article_text(html: str) -> str:
    """Return a page's article text, with whitespace normalized and blocks separated by blank lines."""
    scored_page = ScoredPage(Page(html))
    blocks = (
        _Article(scored_page, best).blocks() if (best := scored_page.best()) else ()
    )
    return "\n\n".join(block.text for block in blocks)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Map each ``(page_id, url, html)`` row to ``(page_id, url, text)`` without a shuffle.

    Menus, page headers and footers, sidebars, notices, ads, forms, scripts, styles and reader comments are removed,
    and character references are decoded. Pages may have any length and depth; as in a browser, an unterminated tag or
    comment hides the rest. The text is empty for null html or a page without an article. Ties between containers are
    broken by document order. Rows are processed independently, so null and duplicate ids and urls pass through.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            texts = pa.array(
                [
                    extract_article_text(html)
                    for html in to_python_strings(batch["html"])
                ],
                pa.string(),
            )
            yield batch.drop_columns("html").append_column("text", texts)

    df = pages.select(col("page_id").cast("bigint"), "url", "html")
    return df.mapInArrow(extract, "page_id bigint, url string, text string")
