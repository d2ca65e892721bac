"""Main-content extraction from web pages using the line-block distribution (Chen, 2010).

With markup stripped, an article is a dense region of long lines, while menus and notices are short lines among blank
ones. Text length is summed over a sliding window of lines. The article starts where that sum reaches a threshold (a
surge) and ends where it drops to zero (a dive). Every page is segmented this way, with or without article markup.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.batches import map_chunks
from tallyframe.llm.corpus import sanitize_text
from tallyframe.llm.markup import TextBlock, strip_markup


class BlockSegment(NamedTuple):
    """The ``blocks`` between two dives, their weighted text ``size``, and whether they reach the surge threshold."""

    blocks: range
    size: float
    surges: bool


@dataclass(frozen=True)
class LineBlockExtractor:
    """Extract the main text of a page by text density.

    A segment is dense if a window of ``window_lines`` lines reaches ``surge_chars``, or the page's peak if that is
    lower. The article is the dense segment that starts with the headline. Figures, tables and sections can cause dives
    within it, so it extends over all segments in the headline's container. Without article markup, it also continues
    after images, and after a lead shorter than ``lead_chars`` if much more text follows. On a page without a headline,
    every dense segment with at least ``least_share`` of the largest one's text is included.
    """

    window_lines: int = 3
    surge_chars: int = 86
    least_share: float = 0.3
    lead_chars: int = 400

    def main_text(self, html: str) -> str:
        blocks = strip_markup(html)
        dense_segments = [
            segment for segment in self._stretches(blocks) if segment.surges
        ]
        min_size = self.least_share * max(
            (segment.size for segment in dense_segments), default=0
        )
        candidate_indices = [
            i
            for segment in dense_segments
            if segment.size >= min_size
            for i in segment.blocks
        ]
        start_idx = _find_headline(blocks, dense_segments)
        if start_idx is None and not _is_mostly_article_text(blocks, candidate_indices):
            return " ".join(blocks[i].text for i in candidate_indices)
        if start_idx is None:
            start_idx = next(i for i in candidate_indices if blocks[i].article)

        container, article_id = self._box(blocks, start_idx)
        segments = self._stretches(blocks, dives=(container.start, container.stop))
        selected = [
            segment for segment in segments if segment.blocks.start in container
        ]
        for segment in (
            segment for segment in segments if segment.blocks.start >= container.stop
        ):
            if article_id or not self._continues(selected, segment, blocks):
                break
            selected.append(segment)
        content_blocks = blocks[selected[0].blocks.start : selected[-1].blocks.stop]
        return " ".join(
            block.text
            for block in content_blocks
            if not article_id or block.article in (0, article_id)
        )

    def between_dives(
        self, lengths: Sequence[float]
    ) -> Iterator[tuple[int, int, bool]]:
        """Yield ``(start, stop, is_dense)`` for each range of lines from a non-empty line to the next zero window."""
        prefix_sums = list(accumulate([*lengths, *[0] * self.window_lines], initial=0))
        window_sums = [
            after - before
            for before, after in zip(prefix_sums, prefix_sums[self.window_lines :])
        ]
        threshold = min(self.surge_chars, max(window_sums))
        start = None
        is_dense = False
        for line, window_sum in enumerate(window_sums):
            if window_sum == 0:
                if start is not None:
                    yield start, line, is_dense
                start, is_dense = None, False
            else:
                start = line if start is None and lengths[line] else start
                is_dense |= window_sum >= threshold

    def _stretches(
        self, blocks: Sequence[TextBlock], dives: Sequence[int] = ()
    ) -> list[BlockSegment]:
        """Split blocks into segments, forcing a break (a full window of blank lines) before each index in ``dives``."""
        block_lines, lengths = [], []
        for i, block in enumerate(blocks):
            lengths += [0] * (
                self.window_lines if i in dives else block.blanks_before
            ) + [block.length]
            block_lines.append(len(lengths) - 1)
        return [
            BlockSegment(
                range(bisect_left(block_lines, start), bisect_left(block_lines, stop)),
                sum(lengths[start:stop]),
                is_dense,
            )
            for start, stop, is_dense in self.between_dives(lengths)
        ]

    def _box(self, blocks: Sequence[TextBlock], start_idx: int) -> tuple[range, int]:
        """Return the container range of the start block and its first body text, and the article id (0 if none)."""
        cumulative_chars = accumulate(block.length for block in blocks[start_idx + 1 :])
        body_idx = next(
            (
                i
                for i, chars in enumerate(cumulative_chars, start_idx + 1)
                if chars >= self.surge_chars
            ),
            start_idx,
        )
        if article_id := blocks[start_idx].article or blocks[body_idx].article:
            own_indices = [
                i for i, block in enumerate(blocks) if block.article == article_id
            ]
            return (
                range(min(own_indices[0], start_idx), own_indices[-1] + 1),
                article_id,
            )
        depth = min(
            (block.shared_depth for block in blocks[start_idx + 1 : body_idx + 1]),
            default=blocks[start_idx].depth,
        )
        own_indices = _container_range(blocks, start_idx, blocks[start_idx].depth)
        common_indices = _container_range(blocks, start_idx, depth)
        # If the common ancestor has content before the headline's own container, it wraps the page, not the article.
        stop = (
            common_indices.stop
            if common_indices.start == own_indices.start
            else _container_range(blocks, body_idx, depth + 1).stop
        )
        return (
            range(
                own_indices.start,
                stop if blocks[body_idx].depth > depth else common_indices.stop,
            ),
            0,
        )

    def _continues(
        self,
        selected: Sequence[BlockSegment],
        next_segment: BlockSegment,
        blocks: Sequence[TextBlock],
    ) -> bool:
        is_adjacent = next_segment.blocks.start == selected[-1].blocks.stop
        is_body = len(selected) == 1 and selected[0].size < min(
            self.lead_chars, next_segment.size / 2
        )
        return (
            next_segment.surges
            and is_adjacent
            and (is_body or blocks[next_segment.blocks.start].follows_picture)
        )


def extract_text(
    pages: DataFrame, extractor: LineBlockExtractor = LineBlockExtractor()
) -> DataFrame:
    """Extract the main text of each page, without a shuffle.

    Returns one row per input row: ``page_id``, ``url``, ``text`` and ``n_chars``, its length in code points.

    Character references are decoded, and whitespace within and between blocks is collapsed to one space. Null, empty
    and boilerplate-only pages yield an empty string. Long pages are not truncated. If dense segments tie, the first
    with a headline is the article; if none has a headline, all are included. Null ids and URLs pass through, duplicate
    rows are preserved, other columns are ignored, and empty input yields no rows.
    """

    def extract_chunk(chunk: pa.RecordBatch) -> dict:
        texts = [extractor.main_text(html) for html in chunk["text"].to_pylist()]
        return {"page_id": chunk["page_id"], "url": chunk["url"], "text": texts}

    rows = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        sanitize_text("html").alias("text"),
    )
    extracted = map_chunks(rows, extract_chunk, "page_id long, url string, text string")
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def _find_headline(
    blocks: Sequence[TextBlock], dense_segments: Sequence[BlockSegment]
) -> int | None:
    """Return the index of the first title in or just before the largest dense segment that has one.

    Falls back to the first title inside an article.
    """
    segment_indices = (
        i
        for segment in sorted(dense_segments, key=lambda segment: -segment.size)
        for i in [*segment.blocks, max(segment.blocks.start - 1, 0)]
    )
    article_indices = (i for i, block in enumerate(blocks) if block.article)
    return next(
        (i for i in chain(segment_indices, article_indices) if blocks[i].is_title), None
    )


def _is_mostly_article_text(
    blocks: Sequence[TextBlock], indices: Sequence[int]
) -> bool:
    """Return whether most text in the given blocks is inside articles. Teasers are also marked up as articles."""
    return sum(blocks[i].length * (1 if blocks[i].article else -1) for i in indices) > 0


def _container_range(blocks: Sequence[TextBlock], block_idx: int, depth: int) -> range:
    """Return the block range of the container at ``depth`` that encloses block ``block_idx``."""
    boundaries = [i for i, block in enumerate(blocks) if block.shared_depth < depth]
    start = max((i for i in boundaries if i <= block_idx), default=0)
    return range(
        start, min((i for i in boundaries if i > block_idx), default=len(blocks))
    )
