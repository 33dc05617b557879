"""Extract the main text of web pages with a two-pass, rule-based block classifier.

The first pass classifies each block by length, stop-word density and link density. The second
resolves undecided blocks from their nearest good or bad neighbours. See Pomikálek,
"Removing boilerplate and duplicate content from web corpora" (2011). Markup that identifies menus,
comments or the article itself is used when present, but is not required.
"""

import string
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from starvault.llm.html_blocks import HEADINGS, Block, Element, parse_page
from starvault.llm.languages import ALL_STOP_WORDS
from starvault.llm.workers import decode, make_text_udf


@dataclass(frozen=True)
class BlockRules:
    """First-pass thresholds. Lengths are in characters; densities are fractions of a block."""

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.1
    high_stop_density: float = 0.2
    max_link_density: float = 0.33
    max_link_density_in_article: float = 0.7
    stop_words: frozenset[str] = ALL_STOP_WORDS


class Label(Enum):
    GOOD = auto()
    BAD = auto()
    NEAR_GOOD = auto()
    AMBIGUOUS = auto()


# Predicates that identify the article from markup, ordered from most to least specific.
_ARTICLE_PREDICATES: tuple[Callable[[Element], bool], ...] = (
    lambda element: element.is_article and element.holds_headline,
    lambda element: element.is_article,
    lambda element: element.is_main,
    lambda element: element.named_as_article,
)


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Replace the ``html`` column with the extracted main ``text`` and its length, ``n_chars``.

    Existing columns with those two names are overwritten; others pass through. Null or empty HTML
    and pages without content produce empty text. Malformed markup is parsed on a best-effort basis.
    Rows are processed independently, so there is no shuffle and duplicate rows are preserved.
    """
    extract_udf = make_text_udf(
        lambda batch: [extract_page_text(decode(html), rules) for html in batch],
        "string",
    )
    extracted = pages.withColumn("text", extract_udf(col("html"))).drop("html")
    return extracted.withColumn("n_chars", length("text"))


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Return the text of a page's good blocks in document order, joined by spaces."""
    blocks, elements = parse_page(html)
    article_elements = _find_article_elements(blocks, elements)
    if not article_elements:
        labels = [classify_block(block, rules) for block in blocks]
        return " ".join(
            _select_texts_by_context(
                blocks, _ensure_good_block(blocks, labels), Label.BAD
            )
        )
    # Filter out boilerplate first, so an ad inside the article does not affect adjacent paragraphs.
    blocks = _select_article_blocks(blocks, article_elements)
    labels = [classify_block(block, rules, in_article=True) for block in blocks]
    return " ".join(_select_texts_by_context(blocks, labels, Label.GOOD))


def classify_block(block: Block, rules: BlockRules, in_article: bool = False) -> Label:
    """Classify a block independently of its neighbours (first pass)."""
    if in_article and block.element.tag == "h1":
        return Label.GOOD
    max_link_density = (
        rules.max_link_density_in_article if in_article else rules.max_link_density
    )
    if block.element.furniture or block.link_density > max_link_density:
        return Label.BAD
    if not in_article and "©" in block.text:
        return Label.BAD
    if len(block.text) < rules.short_length:
        return Label.AMBIGUOUS
    words = block.text.lower().split()
    stop_density = sum(
        word.strip(string.punctuation) in rules.stop_words for word in words
    ) / len(words)
    if stop_density < rules.low_stop_density:
        # Low stop-word density can indicate content (tables, code) or boilerplate (keyword lists).
        return Label.AMBIGUOUS
    long_enough = in_article or len(block.text) >= rules.long_length
    return (
        Label.GOOD
        if long_enough and stop_density >= rules.high_stop_density
        else Label.NEAR_GOOD
    )


def _select_texts_by_context(
    blocks: list[Block], labels: list[Label], boundary_label: Label
) -> Iterable[str]:
    """Resolve undecided blocks from their neighbours and yield the text of good blocks (second pass).

    ``boundary_label`` applies before the first block and after the last. A block between two
    decided blocks with the same label inherits that label. Between a good and a bad block, it is
    kept if it is near-good, if a near-good block separates it from the bad one, or if it shares a
    parent with the good one. A heading in that position is grouped with the content after it.
    """
    prev_neighbours = _find_decided_neighbours(blocks, labels, boundary_label)
    next_neighbours = _find_decided_neighbours(
        blocks[::-1], labels[::-1], boundary_label
    )[::-1]
    for block, label, previous, following in zip(
        blocks, labels, prev_neighbours, next_neighbours
    ):
        if label in (Label.GOOD, Label.BAD):
            keep = label is Label.GOOD
        elif previous.label is following.label:
            keep = previous.label is Label.GOOD
        else:
            good, bad = (
                (previous, following)
                if previous.label is Label.GOOD
                else (following, previous)
            )
            if block.element.tag in HEADINGS:
                keep = good is following or bad.near_good_between
            else:
                same_container = (
                    boundary_label is Label.GOOD or good.parent is block.element.parent
                )
                keep = (
                    label is Label.NEAR_GOOD or bad.near_good_between or same_container
                )
        if keep:
            yield block.text


@dataclass(frozen=True, slots=True)
class _Neighbour:
    label: Label
    parent: Element | None = None
    near_good_between: bool = False


def _find_decided_neighbours(
    blocks: list[Block], labels: list[Label], boundary_label: Label
) -> list[_Neighbour]:
    """Return the nearest preceding good or bad neighbour of each block."""
    neighbours = []
    previous = _Neighbour(boundary_label)
    for block, label in zip(blocks, labels):
        neighbours.append(previous)
        if label in (Label.GOOD, Label.BAD):
            previous = _Neighbour(label, block.element.parent)
        elif label is Label.NEAR_GOOD:
            previous = _Neighbour(
                previous.label, previous.parent, near_good_between=True
            )
    return neighbours


def _ensure_good_block(blocks: list[Block], labels: list[Label]) -> list[Label]:
    """Relabel the longest undecided block as good if the page has no good block.

    This is a fallback for short pages and unsupported languages.
    """
    undecided = [index for index, label in enumerate(labels) if label is not Label.BAD]
    if Label.GOOD in labels or not undecided:
        return labels
    longest = max(undecided, key=lambda index: len(blocks[index].text))
    return [*labels[:longest], Label.GOOD, *labels[longest + 1 :]]


def _find_article_elements(
    blocks: list[Block], elements: list[Element]
) -> set[Element]:
    """Return the article's elements, if markup identifies one with a headline or a third of the text."""
    content_blocks = [block for block in blocks if not block.element.furniture]
    weights = [len(block.text) * (1 - block.link_density) for block in content_blocks]
    headline_container = _find_headline_container(elements)
    for predicate in (
        *_ARTICLE_PREDICATES,
        lambda element: element is headline_container,
    ):
        candidates: set[Element] = set()
        for element in elements:
            if element.parent in candidates or (
                predicate(element) and not element.furniture
            ):
                candidates.add(element)
        weight = sum(
            weight
            for block, weight in zip(content_blocks, weights)
            if block.element in candidates
        )
        has_headline = any(
            element.holds_landmark and element.holds_headline for element in candidates
        )
        if weight and (has_headline or 3 * weight >= sum(weights)):
            return candidates
    return set()


def _find_headline_container(elements: list[Element]) -> Element | None:
    """Return the innermost element with a headline and most, but not all, of the page's text, or None."""
    root = elements[0]
    containers = (
        elem
        for elem in reversed(elements)
        if elem.holds_headline and 2 * elem.chars > root.chars
    )
    innermost = next(
        (container for container in containers if container.tag != "h1"), root
    )
    return innermost if innermost.chars < root.chars else None


def _select_article_blocks(
    blocks: list[Block], article_elements: set[Element]
) -> list[Block]:
    """Return the article's content blocks and headline, which may be in a header or just before the article."""
    indices = [
        index
        for index, block in enumerate(blocks)
        if block.element in article_elements
        and (not block.element.furniture or block.element.tag == "h1")
    ]
    preceding = blocks[indices[0] - 1].element if indices[0] else None
    missing_headline = not any(element.holds_headline for element in article_elements)
    if (
        preceding
        and missing_headline
        and preceding.tag == "h1"
        and not preceding.furniture
    ):
        indices.insert(0, indices[0] - 1)
    return [blocks[index] for index in indices]
