"""Main content extraction from web pages by scoring the DOM tree.

Each paragraph is scored by the length and comma count of its non-link text, and the score propagates to its ancestors
with a weight that decays with distance. Each container's score is discounted by its link density. The top-scoring
container is selected, along with any siblings that appear to belong to the same article.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import char_length

from wardlens.llm.markup import (
    HEADINGS,
    ROOT,
    Element,
    Page,
    parse_page,
    normalize_whitespace,
)
from wardlens.llm.tasks import map_texts

# Tags, ARIA roles and class name keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer menu nav select svg template".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist "
    "comments consent cookie cookies copyright disqus footer gdpr masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo related replies reply respond share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split()
)
# Class names with these prefixes describe the element's context or topic, e.g. "has-sidebar".
_IGNORED_NAME_PREFIXES = ("category-", "has-", "no-", "tag-", "with-", "without-")
_ARTICLE_TAGS = frozenset(["article", "main"])
_ARTICLE_WORDS = frozenset("article content entry main post story".split())
_STORY_WORDS = _ARTICLE_WORDS - {"content", "main"}
_PROSE_TAGS = HEADINGS | frozenset(
    "blockquote caption dd dl dt figcaption figure li ol p pre summary ul".split()
)

# Keywords that indicate a comment thread in a class, ID or heading. Article sections may use them too.
_THREAD_WORDS = frozenset(
    "comentarios comment commentaires comments discussion feedback kommentare reactions replies responses".split()
)
_THREAD_HEADING_WORDS = 3
_POST_TAGS = frozenset(["article", "div", "li"])

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

_MIN_PARAGRAPH_LENGTH = 25
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_ARTICLE_BONUS = 2.0
_SIBLING_SCORE_RATIO = 0.2
_MIN_SIBLING_SCORE = 5.0
_LINK_DENSITY_THRESHOLD = 0.5


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article from each page's full ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Blocks appear in document order, one per line, with whitespace collapsed. The text is empty if the HTML is null,
    empty or has no article. Score ties go to the first container. Returns one row per input row, regardless of ID and
    URL, without a shuffle. Other columns are ignored, and empty input produces no rows.
    """
    extracted = pages.select(
        "page_id", "url", map_texts(_extract_articles, "string", "html").alias("text")
    )
    return extracted.withColumn("n_chars", char_length("text").cast("long"))


def _extract_articles(sources: list[bytes]) -> Iterator[str]:
    return (
        _ScoredTree(parse_page(source.decode(errors="replace"))).article()
        for source in sources
    )


def _name_words(element: Element) -> set[str]:
    names = f"{element.attributes.get('class', '')} {element.attributes.get('id', '')}".split()
    return {
        word.lower()
        for name in names
        if not name.startswith(_IGNORED_NAME_PREFIXES)
        for word in _NAME_WORD.findall(name)
    }


def _is_story_header(element: Element) -> bool:
    """Return whether the class or ID indicates an article header (e.g. "entry-header") rather than a site header."""
    words = _name_words(element)
    return "header" in words and bool(words & _STORY_WORDS)


def _is_boilerplate(element: Element, in_article: bool, wraps_page: bool) -> bool:
    if element.tag in _BOILERPLATE_TAGS or element.tag == "form" and not wraps_page:
        return True
    if element.tag == "header" and not in_article and not _is_story_header(element):
        return not wraps_page
    if not (attributes := element.attributes) or element.tag in (
        "html",
        "body",
        "main",
    ):
        return False
    if (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or attributes.get("role") in _BOILERPLATE_ROLES
    ):
        return True
    if _INVISIBLE.search(attributes.get("style", "")):
        return True
    words = _name_words(element)
    is_site_header = (
        "header" in words and not in_article and not _is_story_header(element)
    )
    return not wraps_page and (is_site_header or bool(words & _BOILERPLATE_WORDS))


def _opening_headings(page: Page) -> dict[int, str]:
    """Map each element that has text to its leading heading, or to an empty string if it starts with other text."""
    headings: dict[int, str] = {}
    for block in page.blocks:
        if text := "".join(part for _, part in block).strip():
            index = page.elements[block[0][0]].block
            heading = text if page.elements[index].tag in HEADINGS else ""
            while index not in headings:
                headings[index] = heading
                index = page.elements[index].parent
    return headings


def _find_comment_threads(page: Page, text_lengths: list[int]) -> Iterator[int]:
    """Yield indices of elements that are labelled as comments and consist mostly of posts (siblings with no heading)."""
    headings = _opening_headings(page)
    post_lengths_by_parent = defaultdict(list)
    for index, heading in headings.items():
        if page.elements[index].tag in _POST_TAGS and not heading:
            post_lengths_by_parent[page.elements[index].parent].append(
                text_lengths[index]
            )
    for parent, post_lengths in post_lengths_by_parent.items():
        for index in (parent, page.elements[parent].parent):
            if len(post_lengths) > 1 and 2 * sum(post_lengths) > text_lengths[index]:
                tokens = headings[index].lower().split(maxsplit=_THREAD_HEADING_WORDS)
                heading_words = (
                    {word.strip(":") for word in tokens}
                    if len(tokens) <= _THREAD_HEADING_WORDS
                    else set()
                )
                if (heading_words | _name_words(page.elements[index])) & _THREAD_WORDS:
                    yield index


def _score_paragraph(text: str) -> float:
    """Score a paragraph: up to 1 as a base score, plus 1 per comma, plus 1 per 100 characters (capped at 3)."""
    return (
        min(len(text) / _MIN_PARAGRAPH_LENGTH, 1)
        + sum(map(text.count, ",，、،"))
        + min(len(text) / 100, 3)
    )


class _Block(NamedTuple):
    element: int
    text: str
    points: float


class _ScoredTree:
    """A page's DOM tree with content scores. Per-element values are stored in lists indexed by element."""

    def __init__(self, page: Page):
        self._elements = page.elements
        in_boilerplate, in_link = self._inherited_marks(page)
        self._blocks: list[_Block] = []
        text_lengths = [0] * len(in_boilerplate)
        link_lengths = [0] * len(in_boilerplate)
        for block in page.blocks:
            fragments = [
                (index, text) for index, text in block if not in_boilerplate[index]
            ]
            if block_text := normalize_whitespace(
                "".join(text for _, text in fragments)
            ):
                non_link_text = normalize_whitespace(
                    "".join(text for index, text in fragments if not in_link[index])
                )
                self._blocks.append(
                    _Block(
                        self._elements[fragments[0][0]].block,
                        block_text,
                        _score_paragraph(non_link_text),
                    )
                )
                for index, text in fragments:
                    text_lengths[index] += len(text.strip())
                    link_lengths[index] += len(text.strip()) * in_link[index]
        self._letters, self._link_letters = self._summed_up(
            text_lengths
        ), self._summed_up(link_lengths)
        self._scores = self._container_scores()

    def article(self) -> str:
        if not any(self._scores.values()):
            return ""
        selected = self._with_siblings(self._best_container())
        keep_mask = [ROOT in selected]
        for index, element in enumerate(self._elements[1:], 1):
            keep_mask.append(
                index in selected
                or keep_mask[element.parent]
                and not self._is_link_list(index)
            )
        return "\n".join(text for index, text, _ in self._blocks if keep_mask[index])

    def _summed_up(self, values: list[int]) -> list[int]:
        """Accumulate per-element values into subtree totals in place, and return the list."""
        for index in range(len(values) - 1, ROOT, -1):
            values[self._elements[index].parent] += values[index]
        return values

    def _inherited_marks(self, page: Page) -> tuple[list[bool], list[bool]]:
        """Return two lists of per-element flags: inside boilerplate, and inside a link.

        Some sites wrap the whole page in a form, or in an element named after its sidebar. An element that contains
        the headline and most of the text is treated as such a wrapper.
        """
        text_lengths = [0] * len(page.elements)
        for block in page.blocks:
            for index, text in block:
                text_lengths[index] += len(text.strip())
        text_lengths = self._summed_up(text_lengths)
        landmarks = self._summed_up(
            [int(element.tag in ("h1", "main")) for element in page.elements]
        )
        # If there is no headline elsewhere, an apparent comment thread may be the article itself.
        threads = (
            {
                index
                for index in _find_comment_threads(page, text_lengths)
                if not landmarks[index]
            }
            if landmarks[ROOT]
            else set()
        )
        in_boilerplate = [False]
        in_link = [False]
        in_article = [False]
        for index, element in enumerate(page.elements[1:], 1):
            wraps_page = (
                landmarks[index] > 0 and 2 * text_lengths[index] > text_lengths[ROOT]
            )
            is_excluded = in_boilerplate[element.parent] or index in threads
            in_boilerplate.append(
                is_excluded
                or _is_boilerplate(element, in_article[element.parent], wraps_page)
            )
            in_link.append(
                in_link[element.parent]
                or element.tag == "a"
                and "href" in element.attributes
            )
            in_article.append(
                in_article[element.parent] or element.tag in _ARTICLE_TAGS
            )
        return in_boilerplate, in_link

    def _link_density(self, index: int) -> float:
        return self._link_letters[index] / max(1, self._letters[index])

    def _container_scores(self) -> dict[int, float]:
        # Lists and blockquotes are part of the surrounding prose, so their scores go to the enclosing container.
        containers = [ROOT]
        for index, element in enumerate(self._elements[1:], 1):
            is_container = element.block == index and element.tag not in _PROSE_TAGS
            containers.append(index if is_container else containers[element.parent])

        raw_scores: dict[int, float] = {}
        for index, _, block_score in self._blocks:
            for weight in _ANCESTOR_WEIGHTS:
                index = containers[index]
                raw_scores[index] = raw_scores.get(index, 0) + weight * block_score
                if index == ROOT:
                    break
                index = self._elements[index].parent
        return {
            index: total
            * (1 - self._link_density(index))
            * (_ARTICLE_BONUS if self._is_named_article(index) else 1)
            for index, total in sorted(raw_scores.items())
        }

    def _is_named_article(self, index: int) -> bool:
        element = self._elements[index]
        return element.tag in _ARTICLE_TAGS or bool(
            element.attributes and _name_words(element) & _ARTICLE_WORDS
        )

    def _best_container(self) -> int:
        """Return the index of the top-scoring element, or of its enclosing ``<article>`` if there is one."""
        best = ancestor = max(self._scores, key=self._scores.__getitem__)
        while ancestor != ROOT and self._elements[ancestor].tag != "article":
            ancestor = self._elements[ancestor].parent
        return best if ancestor == ROOT else ancestor

    def _with_siblings(self, best: int) -> set[int]:
        min_score = max(
            _MIN_SIBLING_SCORE, _SIBLING_SCORE_RATIO * max(self._scores.values())
        )
        is_self_contained = self._elements[best].tag in _ARTICLE_TAGS
        # Walk up through wrappers that contain no other text to reach the actual siblings.
        while (
            best != ROOT
            and self._letters[self._elements[best].parent] == self._letters[best]
        ):
            best = self._elements[best].parent
        best_element = self._elements[best]

        def should_include(index: int, sibling: Element) -> bool:
            if (
                self._link_density(index) > _LINK_DENSITY_THRESHOLD
                and sibling.tag not in HEADINGS
            ):
                return False
            if _is_story_header(sibling):
                return True
            if is_self_contained:
                return (
                    sibling.tag == "h1"
                    or sibling.tag == best_element.tag
                    and self._scores.get(index, 0) >= min_score
                )
            has_same_class = (
                "class" in best_element.attributes
                and sibling.attributes.get("class") == best_element.attributes["class"]
            )
            return (
                has_same_class
                or sibling.tag in _PROSE_TAGS
                or self._scores.get(index, 0) >= min_score
            )

        siblings = (
            (index, element)
            for index, element in enumerate(self._elements)
            if element.parent == best_element.parent
        )
        return {
            best,
            *(
                index
                for index, sibling in siblings
                if index != ROOT and should_include(index, sibling)
            ),
        }

    def _is_link_list(self, index: int) -> bool:
        """Return whether the element is an unlabelled menu. A ``<ul>`` directly under ``<article>`` counts as content."""
        element = self._elements[index]
        if element.tag not in ("div", "ul") or self._link_density(index) < 0.9:
            return False
        return element.tag == "div" or self._elements[element.parent].tag != "article"
