"""Extract the main text of web pages using two-pass, rule-based block classification.

The first pass classifies each block independently by length, stop word density and link density. The second
reclassifies ambiguous blocks using the nearest good or bad block on each side (based on Pomikálek,
"Removing boilerplate and duplicate content from web corpora", 2011).

Semantic markup is used when available. Menus, adverts and similar boilerplate are dropped. Content marked as
the article is classified more leniently: low stop word density makes a block ambiguous rather than bad, and
the article boundaries count as good neighbours.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from channelwise.llm.batches import map_slices
from channelwise.llm.columns import null_to_empty
from channelwise.llm.html_blocks import Block, extract_content_blocks
from channelwise.llm.stop_words import STOP_WORDS

GOOD = "good"
BAD = "bad"
NEAR_GOOD = "near good"
SHORT = "short"

_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class BlockThresholds:
    """Thresholds for first-pass block classification. Lengths are in code points."""

    short_length: int = 70
    good_length: int = 150
    low_stop_density: float = 0.1
    good_stop_density: float = 0.2
    max_link_density: float = 0.35
    max_link_density_in_article: float = 0.8
    stop_words: Collection[str] = STOP_WORDS


def extract_main_text(
    pages: DataFrame, rules: BlockThresholds = BlockThresholds()
) -> DataFrame:
    """Add a ``text`` column with the good blocks of the full ``html``, space-separated in page order.

    Character references are decoded and whitespace is collapsed to single spaces. Null, empty and
    boilerplate-only pages produce an empty string. Malformed HTML is parsed leniently. Rows are processed
    independently without a shuffle, and other columns are preserved.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html, rules) for html in html_batch.to_pylist()], pa.string()
        )

    text_col = map_slices(
        pages.sparkSession, extract_batch, null_to_empty("html"), "string", _SLICE_BYTES
    )
    return pages.withColumn("text", text_col)


def main_text(html: str, rules: BlockThresholds = BlockThresholds()) -> str:
    """Extract the main text from a single HTML page."""
    blocks, in_article = extract_content_blocks(html)
    labels = reclassify_by_context(
        [classify_block(block, rules, in_article) for block in blocks],
        GOOD if in_article else BAD,
    )
    # Keep link-free headings that directly precede a good block, since they introduce its content.
    for index in reversed(range(len(blocks) - 1)):
        if (
            blocks[index].is_heading
            and labels[index + 1] == GOOD
            and not blocks[index].link_length
        ):
            labels[index] = GOOD
    return " ".join(block.text for block, label in zip(blocks, labels) if label == GOOD)


def classify_block(block: Block, rules: BlockThresholds, in_article: bool) -> str:
    """Classify a block independently of its neighbours (first pass)."""
    max_link_density = (
        rules.max_link_density_in_article if in_article else rules.max_link_density
    )
    if block.link_length > max_link_density * len(block.text):
        return BAD
    if len(block.text) < rules.short_length:
        return NEAR_GOOD if in_article and not block.link_length else SHORT
    words = block.text.lower().split()
    stop_density = sum(map(rules.stop_words.__contains__, words)) / len(words)
    if stop_density >= rules.good_stop_density and len(block.text) >= rules.good_length:
        return GOOD
    return NEAR_GOOD if stop_density >= rules.low_stop_density or in_article else BAD


def reclassify_by_context(labels: Sequence[str], boundary_label: str) -> list[str]:
    """Resolve ambiguous labels using the nearest good or bad block on each side (second pass).

    A short block becomes good if both neighbours are good; a near-good block needs only one.
    ``boundary_label`` acts as the neighbour before the first block and after the last. If neither the
    boundary nor any block is good, near-good blocks are promoted to good.
    """
    if boundary_label == BAD and GOOD not in labels:
        labels = [GOOD if label == NEAR_GOOD else label for label in labels]

    def forward_fill(ordered_labels: Iterable[str]) -> Iterator[str]:
        last_resolved = boundary_label
        for label in ordered_labels:
            last_resolved = label if label in (GOOD, BAD) else last_resolved
            yield last_resolved

    neighbour_pairs = zip(
        forward_fill(labels), reversed(list(forward_fill(reversed(labels))))
    )
    return [
        GOOD if neighbours.count(GOOD) >= (1 if label == NEAR_GOOD else 2) else BAD
        for label, neighbours in zip(labels, neighbour_pairs)
    ]
