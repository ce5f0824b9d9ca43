"""Main-text extraction from web pages using tag-path ratios.

An article's paragraphs share a tag path with long, well-punctuated text. Each path's features are
its text length and punctuation count, in total and per block. The features are smoothed over the
path tree, so that headings and lists benefit from adjacent paragraphs, then combined into one
score. Blocks on paths that score above a threshold are extracted as content. Pages are processed
independently, so no shuffle is required.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from cagewatch.llm.page_blocks import HEADING_TAGS, Block, TagPath, parse_page
from cagewatch.llm.texts import map_texts

CONTENT_SCORE_THRESHOLD = 0.4

# Decay factor applied to a feature when smoothing crosses a page region boundary.
_REGION_DECAY = 0.25
# Paths above this link density are treated as navigation, unless they are headings.
_MAX_LINK_DENSITY = 0.5
_PUNCTUATION = re.compile("[.,;:!?…。，、；：！？،؟।]")


def main_text(html: Column | str, threshold: float = CONTENT_SCORE_THRESHOLD) -> Column:
    """Extract a page's content blocks in document order, joined by blank lines.

    HTML entities are decoded, and whitespace within a block is collapsed to one space. A path is
    content if it scores at least ``threshold`` times the page's top score, so all paths tied for
    the top are kept. A page that is null, empty or has no content returns an empty string.
    """

    def extract(pages: pa.Array) -> pa.Array:
        texts = [
            "\n\n".join(extract_content_blocks(p.decode(), threshold))
            for p in pages.to_pylist()
        ]
        return pa.array(texts, pa.string())

    return map_texts(html, extract, "string")


def extract_main_text(
    pages: DataFrame, threshold: float = CONTENT_SCORE_THRESHOLD
) -> DataFrame:
    """Add or replace ``text`` with the `main_text` of ``html``.

    All rows are preserved, including duplicates.
    """
    return pages.withColumn("text", main_text("html", threshold))


def extract_content_blocks(
    html: str, threshold: float = CONTENT_SCORE_THRESHOLD
) -> list[str]:
    """Return the text of a page's content blocks, including the headings that precede them."""
    paths, blocks = parse_page(html)
    if not blocks:
        return []
    scores = score_paths(paths, blocks)
    is_content = ((scores > 0) & (scores >= threshold * scores.max())).tolist()
    content, keep_block = [], False
    for block in reversed(blocks):
        keep_block = is_content[block.path] or (
            keep_block and _is_content_heading(paths, block, content[-1])
        )
        if keep_block:
            content.append(block)
    return [block.text for block in reversed(content)]


def score_paths(paths: list[TagPath], blocks: list[Block]) -> np.ndarray:
    """Score each path as the geometric mean of its four smoothed features, or 0 for navigation."""
    path_indices = [block.path for block in blocks]

    def sum_by_path(values: list[int]) -> np.ndarray:
        return np.bincount(path_indices, values, len(paths))

    block_count = sum_by_path([1] * len(blocks))
    text_chars = sum_by_path([len(block.text) for block in blocks])
    link_chars = sum_by_path([block.link_chars for block in blocks])
    punctuation_count = sum_by_path(
        [len(_PUNCTUATION.findall(block.text)) for block in blocks]
    )
    is_heading = np.array([path.tag in HEADING_TAGS for path in paths])
    is_prose = (block_count > 0) & (
        is_heading | (link_chars <= _MAX_LINK_DENSITY * text_chars)
    )
    totals = (
        np.column_stack([text_chars - link_chars, punctuation_count + 1])
        * is_prose[:, None]
    )
    features = np.hstack([totals, totals / np.maximum(block_count, 1)[:, None]])
    return _smooth_measures(paths, features).prod(axis=1) ** 0.25 * is_prose


def _smooth_measures(paths: list[TagPath], features: np.ndarray) -> np.ndarray:
    """Propagate each feature's maximum across the path tree, decaying at each region boundary."""
    smoothed = features.copy()
    edges = [
        (index, path.parent, _REGION_DECAY if path.starts_region else 1.0)
        for index, path in enumerate(paths)
    ]
    for child, parent, decay in reversed(edges):
        smoothed[parent] = np.maximum(smoothed[parent], decay * smoothed[child])
    for child, parent, decay in edges:
        smoothed[child] = np.maximum(smoothed[child], decay * smoothed[parent])
    return smoothed


def _is_content_heading(paths: list[TagPath], block: Block, next_block: Block) -> bool:
    """Check whether ``block`` is a heading whose parent element also contains ``next_block``."""
    if paths[block.path].tag not in HEADING_TAGS:
        return False
    parent = paths[block.path].parent
    ancestor = next_block.path
    while ancestor > parent:
        ancestor = paths[ancestor].parent
    return ancestor == parent and (parent > 0 or not block.link_chars)
