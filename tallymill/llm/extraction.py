"""Main text extraction from web pages by scoring the element tree.

1. Remove boilerplate: non-content elements, and those whose tag, role, class or id marks them as a
   menu, header, footer, sidebar, notice, ad, form or comment.
2. Score each paragraph by length and comma count, and propagate the score to its ancestors with
   decreasing weights. Discount each element's score by its link density.
3. Keep the highest-scoring container and any siblings that continue it, dropping link lists nested
   inside them.
"""

import operator
import re
from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.columns import nest_columns, unnest_columns
from tallymill.llm.html_tree import (
    BLOCK_TAGS,
    HEADING_TAGS,
    TEXT_BLOCK_TAGS,
    Element,
    Page,
    parse,
    collapse_whitespace,
)

# Elements that never contain body text.
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
# Tags, ARIA roles and class/id tokens that identify boilerplate or article content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb "
    "breadcrumbs comment comments consent cookie cookies copyright discussion foot footer gdpr "
    "header masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "promo recommended related replies reply respond share sharing side sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)
_ARTICLE_NAMES = frozenset("article entry post story".split())
_CONTENT_NAMES = _ARTICLE_NAMES | frozenset("body content main text".split())
_COMMENTS_HEADING = re.compile(
    r"[\W\d]*+(?:reader )?(?:comments?|replies|commentaires?|comentarios?|kommentare?)[\W\d]*+",
    re.IGNORECASE,
)
_NAME_TOKEN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z0-9]+(?![a-z])")
# Modifier classes such as "has-sidebar" or "tag-social" do not indicate an element's purpose.
_MODIFIER_CLASS = re.compile(
    r"(?<![A-Za-z])(?:has|no|with|without|is|tag|category)[-_]\S*"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

_LIST_CONTAINER_TAGS = frozenset("div dl ol section table ul".split())
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_NAME_BONUS = 1.5
_TITLE_BONUS = 1.9
_ARTICLE_BONUS = 3
_TITLED_ARTICLE_BONUS = 100
_FULL_PARAGRAPH_CHARS = 25
_MIN_SIBLING_SCORE_RATIO = 0.25
_MAX_LINK_DENSITY = 0.5


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text`` (`extract_main_text` of ``html``) and ``n_chars`` (its length in code points).

    Null pages and pages without an article produce an empty string. Pages are processed in full
    regardless of length or nesting depth. Rows are processed independently and not deduplicated.
    Existing ``text`` and ``n_chars`` columns are replaced; all others are preserved. Empty input
    produces an empty result. No shuffle is required.
    """
    nested = nest_columns(
        pages, text=F.arrow_udf(_extract_main_text_batch, "string")("html")
    )
    return unnest_columns(nested, text="text", n_chars=F.length("text").cast("bigint"))


def _extract_main_text_batch(pages: pa.Array) -> pa.Array:
    return pa.array(
        (extract_main_text(html.as_py() or "") for html in pages),
        pa.string(),
        size=len(pages),
    )


def extract_main_text(html: str) -> str:
    """Return a page's article text, one block per line. Score ties go to the first container."""
    return "\n".join(_ScoredPage(parse(html)).article())


class _ScoredPage:
    """A page scored after boilerplate removal. Metric lists are indexed by ``Element.number``."""

    def __init__(self, page: Page):
        self.elements = page.elements
        self.blocks: list[tuple[Element, str]] = []
        chars, link_chars, base_scores = ([0] * len(page.elements) for _ in range(3))
        is_boilerplate = _flag_boilerplate(page)
        for run in page.runs:
            fragments = [
                (element, text)
                for element, text in run
                if not is_boilerplate[element.number]
            ]
            text = collapse_whitespace("".join(text for _, text in fragments))
            if text.strip():
                block = fragments[0][0].block
                non_link_text = collapse_whitespace(
                    "".join(part for node, part in fragments if not node.in_link)
                )
                self.blocks.append((block, text))
                chars[block.number] += len(text)
                link_chars[block.number] += len(text) - len(non_link_text)
                base_scores[block.container.number] += _score_paragraph(non_link_text)
        self.points = _propagate_scores(page, base_scores)
        self.titled = {block.container for block, _ in self.blocks if block.tag == "h1"}
        self.titles = _aggregate_subtrees(
            page, [element in self.titled for element in page.elements]
        )
        self.chars = _aggregate_subtrees(page, chars)
        self.links = _aggregate_subtrees(page, link_chars)
        self.all_points = _aggregate_subtrees(page, base_scores)
        self.peak_points = _aggregate_subtrees(page, base_scores, max)

    def link_density(self, element: Element) -> float:
        return self.links[element.number] / max(self.chars[element.number], 1)

    def score(self, element: Element) -> float:
        """Return the element's score, discounted by link density and boosted for article markup."""
        score = self.points[element.number] * (1 - self.link_density(element))
        if score and _is_article(element):
            has_title = self.titles[element.number]
            return score * (_TITLED_ARTICLE_BONUS if has_title else _ARTICLE_BONUS)
        if score and _get_name_tokens(element) & _CONTENT_NAMES:
            score *= _NAME_BONUS
        return score * _TITLE_BONUS if element in self.titled else score

    def article(self) -> Iterator[str]:
        best = self._widened(max(self.elements, key=self.score))
        is_selected = [False] * len(self.elements)
        for element in self.elements:
            if element is best:
                is_selected[element.number] = self.link_density(best) < 1
            elif element.parent and is_selected[element.parent.number]:
                is_link_list = (
                    element.tag in _LIST_CONTAINER_TAGS
                    and self.link_density(element) > _MAX_LINK_DENSITY
                )
                is_selected[element.number] = not is_link_list
            elif (
                best.parent
                and element.parent
                and element.parent.block is best.parent.block
            ):
                is_selected[element.number] = (
                    element.tag in BLOCK_TAGS and self._continues(element, best)
                )
        return (text for block, text in self.blocks if is_selected[block.number])

    def _widened(self, best: Element) -> Element:
        """Return the enclosing article element, or else the outermost block with the same text."""
        ancestor = best
        while ancestor and not _is_article(ancestor):
            if self.chars[ancestor.number] == self.chars[best.number]:
                best = ancestor
            ancestor = ancestor.parent and ancestor.parent.block
        return ancestor or best

    def _continues(self, sibling: Element, best: Element) -> bool:
        if self.link_density(sibling) > _MAX_LINK_DENSITY:
            return False
        if sibling.tag == "h1" and sibling.number < best.number:
            return True
        sibling_class, best_class = (
            element.attributes.get("class") for element in (sibling, best)
        )
        same_markup = (sibling.tag, sibling_class) == (best.tag, best_class)
        # Text spread across many containers indicates a list of teasers or comments.
        peak_score = self.peak_points[sibling.number]
        is_content = 2 * peak_score > self.all_points[sibling.number]
        is_content &= (
            peak_score >= _MIN_SIBLING_SCORE_RATIO * self.peak_points[best.number]
        )
        if _is_article(best):
            return same_markup and is_content
        if (
            sibling.tag in TEXT_BLOCK_TAGS
            or same_markup
            and (sibling_class or sibling.tag == "section")
        ):
            return True
        return is_content and (
            not sibling_class
            or bool(
                _get_name_tokens(sibling) & (_get_name_tokens(best) | _CONTENT_NAMES)
            )
        )


def _score_paragraph(text: str) -> float:
    n_commas = sum(map(text.count, ",،、，"))
    return min(len(text) / _FULL_PARAGRAPH_CHARS, 1) + len(text) / 100 + n_commas


def _propagate_scores(page: Page, base_scores: list[float]) -> list[float]:
    scores = [0.0] * len(base_scores)
    for element, base_score in zip(page.elements, base_scores):
        for weight in _ANCESTOR_WEIGHTS if base_score else ():
            scores[element.number] += weight * base_score
            if not element.parent:
                break
            element = element.parent.container
    return scores


def _aggregate_subtrees(
    page: Page, values: list, combine: Callable = operator.add
) -> list:
    values = list(values)
    for element in reversed(page.elements[1:]):
        parent_idx = element.parent.number
        values[parent_idx] = combine(values[parent_idx], values[element.number])
    return values


def _get_name_tokens(element: Element) -> set[str]:
    if not element.attributes:
        return set()
    names = " ".join(element.attributes.get(name) or "" for name in ("class", "id"))
    return {
        token.lower() for token in _NAME_TOKEN.findall(_MODIFIER_CLASS.sub("", names))
    }


def _is_article(element: Element) -> bool:
    return (
        element.tag == "article" or element.attributes.get("itemprop") == "articleBody"
    )


def _has_article_name(element: Element) -> bool:
    return bool(_get_name_tokens(element) & _ARTICLE_NAMES)


def _is_main(element: Element) -> bool:
    return element.tag == "main" or element.attributes.get("role") == "main"


def _is_non_content(element: Element) -> bool:
    attributes = element.attributes
    return element.tag in _NON_CONTENT_TAGS or bool(
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attributes.get("style") or "")
    )


def _looks_like_boilerplate(element: Element) -> bool:
    if (
        element.tag in _BOILERPLATE_TAGS
        or element.attributes.get("role") in _BOILERPLATE_ROLES
    ):
        return True
    # Skip headings, whose ids are usually generated from the heading text.
    return element.tag not in HEADING_TAGS and bool(
        _get_name_tokens(element) & _BOILERPLATE_NAMES
    )


def _flag_boilerplate(page: Page) -> list[bool]:
    """Return a mask of the elements whose text should be dropped.

    If the page has a main element, everything outside it is dropped. To avoid false positives, keep
    form or layout elements that wrap either the main element or the title and most of the text.
    Headings in an article's own header are also kept.
    """
    elements = page.elements
    drop_mask = _propagate_to_descendants(
        page, [_is_non_content(element) for element in elements]
    )
    prose_chars = _count_prose_chars(page, drop_mask)
    is_main = [
        _is_main(element) and prose_chars[element.number] > 0 for element in elements
    ]
    main_counts = _aggregate_subtrees(page, is_main)
    in_main = _propagate_to_descendants(page, is_main)
    title_counts = _aggregate_subtrees(
        page, [element.tag == "h1" for element in elements]
    )
    is_article = [
        _is_article(element) or _has_article_name(element) for element in elements
    ]
    in_article = _propagate_to_descendants(
        page, list(map(operator.or_, is_article, is_main))
    )
    if main_counts[0]:
        drop_mask = [
            is_dropped or not (main_counts[idx] or in_main[idx])
            for idx, is_dropped in enumerate(drop_mask)
        ]

    is_article_header = [False] * len(elements)
    for element in filter(_looks_like_boilerplate, elements):
        idx = element.number
        if main_counts[idx]:
            continue
        if element.tag == "header" or "header" in _get_name_tokens(element):
            is_article_header[idx] = in_article[idx]
            drop_mask[idx] |= not in_article[idx]
        else:
            drop_mask[idx] |= not (
                title_counts[idx] and 2 * prose_chars[idx] > prose_chars[0]
            )
    for section in _find_comment_sections(page):
        drop_mask[section.number] = True
    element_flags = zip(
        elements,
        _propagate_to_descendants(page, drop_mask),
        _propagate_to_descendants(page, is_article_header),
    )
    return [
        is_dropped or in_header and element.block.tag not in HEADING_TAGS
        for element, is_dropped, in_header in element_flags
    ]


def _propagate_to_descendants(page: Page, flags: list[bool]) -> list[bool]:
    """Return a mask of the elements that are flagged or have a flagged ancestor."""
    flags = list(flags)
    for element in page.elements[1:]:
        flags[element.number] |= flags[element.parent.number]
    return flags


def _count_prose_chars(page: Page, drop_mask: list[bool]) -> list[int]:
    chars = [0] * len(page.elements)
    for element, text in chain.from_iterable(page.runs):
        if not (
            drop_mask[element.number]
            or element.in_link
            or element.block.tag in HEADING_TAGS
        ):
            chars[element.number] += len(text.strip())
    return _aggregate_subtrees(page, chars)


def _find_comment_sections(page: Page) -> Iterator[Element]:
    """Yield elements whose first child is a heading such as "12 comments"."""
    for element, text in chain.from_iterable(page.runs):
        heading = element.block
        if (
            heading.tag in HEADING_TAGS
            and 0 < heading.parent.number == heading.number - 1
        ):
            if _COMMENTS_HEADING.fullmatch(text):
                yield heading.parent
