"""Main text extraction from web pages by two-pass, rule-based block classification (after Pomikálek, 2011).

The first pass classifies each block independently by link density, length and stop-word density. The
second resolves uncertain blocks from their nearest good or bad neighbors. Markup that identifies
boilerplate (menus, comments, etc.) or the article itself is used to narrow down the candidate blocks.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cohortkit.llm.columns import whole_text
from cohortkit.llm.html_blocks import (
    ARTICLE,
    ARTICLE_HEADER,
    HEADING_TAGS,
    MAIN,
    UNMARKED,
    TextBlock,
    extract_text_blocks,
)
from cohortkit.llm.stop_words import STOP_WORDS
from cohortkit.llm.workers import list_udf

# First-pass labels, from worst to best. The middle three mark a block as uncertain.
BAD, SHORT, UNLIKE_PROSE, NEAR_GOOD, GOOD = range(5)


@dataclass(frozen=True)
class BlockRules:
    max_link_density: float = 0.5
    short_chars: int = 70
    long_chars: int = 200
    low_stop_density: float = 0.1
    high_stop_density: float = 0.2
    min_marked_share: float = 0.2
    stop_words: frozenset[str] = STOP_WORDS

    def judge(self, block: TextBlock) -> int:
        """Classify a block independently of its neighbors (the first pass)."""
        is_headline = block.region == ARTICLE_HEADER and block.tag in HEADING_TAGS
        if block.link_density > self.max_link_density or (
            block.region < UNMARKED and not is_headline
        ):
            return BAD
        if len(block.text) < self.short_chars:
            return SHORT
        words = block.text.lower().split()
        stop_density = sum(map(self.stop_words.__contains__, words)) / len(words)
        is_long = len(block.text) >= self.long_chars
        if stop_density < self.low_stop_density:
            return UNLIKE_PROSE if is_long else SHORT
        return GOOD if is_long and stop_density >= self.high_stop_density else NEAR_GOOD


def extract_main_text(
    pages: DataFrame, rules: BlockRules = BlockRules(), html: str = "html"
) -> DataFrame:
    """Add a ``text`` column with the page's content blocks in order, one per line, with markup removed.

    Null or empty pages and pages without an article yield an empty string. Long pages are not
    truncated, and malformed markup is parsed on a best-effort basis. Preserves all rows, overwrites
    any existing ``text`` column, and does not shuffle.
    """
    extract_udf = list_udf(
        lambda sources: (main_text(source, rules) for source in sources), "string"
    )
    return pages.withColumn("text", extract_udf(whole_text(html)))


def main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text. If it is all boilerplate, reparse in case the layout wraps a headline and clear prose."""
    if text := _extract_article_text(extract_text_blocks(html), rules):
        return text
    unwrapped = extract_text_blocks(html, unwrap=True)
    return (
        _extract_article_text(unwrapped, rules)
        if GOOD in map(rules.judge, unwrapped)
        else ""
    )


def _extract_article_text(blocks: list[TextBlock], rules: BlockRules) -> str:
    labels = [rules.judge(block) for block in blocks]
    region = _select_article_region(
        [block for block, label in zip(blocks, labels) if label != BAD], rules
    )
    labels = [
        label if block.region in (region, ARTICLE_HEADER) else BAD
        for block, label in zip(blocks, labels)
    ]
    # If no block is GOOD, fall back to the highest-ranked blocks, unless all candidates are SHORT.
    best_label = max([*labels, UNLIKE_PROSE])
    labels = [GOOD if label == best_label else label for label in labels]
    return "\n".join(
        block.text
        for block in _select_content_blocks(blocks, labels, is_marked=region > UNMARKED)
    )


def _select_article_region(candidates: list[TextBlock], rules: BlockRules) -> int:
    """Return the highest-priority region with a heading or enough text, since teasers are often marked as articles too."""
    min_chars = rules.min_marked_share * sum(len(block.text) for block in candidates)
    for region in (ARTICLE, MAIN):
        in_region = [block for block in candidates if block.region == region]
        if (
            any(block.tag in HEADING_TAGS for block in in_region)
            or sum(len(block.text) for block in in_region) > min_chars
        ):
            return region
    return UNMARKED


def _select_content_blocks(
    blocks: list[TextBlock], labels: list[int], is_marked: bool
) -> Iterable[TextBlock]:
    """Yield good blocks, and uncertain ones whose good neighbors and positive signals total at least two (second pass)."""
    good_container_tags = {
        (block.container, block.tag)
        for block, label in zip(blocks, labels)
        if label == GOOD
    }
    prev_labels = _forward_fill_labels(labels)
    next_labels = reversed(_forward_fill_labels(reversed(labels)))
    for block, label, prev_label, next_label in zip(
        blocks, labels, prev_labels, next_labels
    ):
        has_good_sibling = (block.container, block.tag) in good_container_tags
        signals = (
            label == NEAR_GOOD,
            block.tag in HEADING_TAGS and next_label == GOOD,
            has_good_sibling,
            has_good_sibling and block.tag == "p",
            is_marked,
            is_marked and not block.link_density,
        )
        if label == GOOD or (
            label != BAD
            and (prev_label == GOOD) + (next_label == GOOD) + sum(signals) >= 2
        ):
            yield block


def _forward_fill_labels(labels: Iterable[int]) -> list[int]:
    """Return the nearest preceding GOOD or BAD label for each block. The page boundary counts as BAD."""
    filled = [BAD]
    for label in labels:
        filled.append(label if label in (GOOD, BAD) else filled[-1])
    return filled[:-1]
