"""Main text extraction from web pages, based on the line-block text distribution.

After the markup is stripped, line lengths are summed over a sliding window. The sums rise sharply where body text
begins, and drop to zero across consecutive container boundaries or link lists. The article is the segment between such
a rise and the next drop, plus any continuation segments within the same enclosing container.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from crosswind.llm.html_lines import Container, Line, extract_text_lines
from crosswind.llm.tasks import Columns, add_text_features, valid_utf8_column

# Score multipliers for text marked up as an article and for segments that contain the headline.
_ARTICLE_WEIGHT = 8
_HEADLINE_WEIGHT = 8
# Lines whose ratio of non-link text is below this value are treated as blank.
_MIN_NON_LINK_RATIO = 0.3


def extract_main_text(
    pages: DataFrame, window: int = 2, min_block_chars: int = 80
) -> DataFrame:
    """Add ``text``, the article extracted from each full ``html`` page, one trimmed line per block in page order.

    ``window`` is the number of lines in a block, and ``min_block_chars`` is the character count a block must reach. On
    pages with little text, the threshold is lowered to the largest block sum. Null, empty and boilerplate-only pages
    yield an empty string. Rows are processed independently without a shuffle, so duplicate rows and nulls in other
    columns pass through.
    """
    if window < 1:
        raise ValueError("window must be at least 1")

    def extract_batch(html_pages: pa.Array) -> Columns:
        return {
            "text": [
                extract_page_text(html or "", window, min_block_chars)
                for html in html_pages.to_pylist()
            ]
        }

    return add_text_features(
        pages, valid_utf8_column("html"), "text string", extract_batch
    )


def extract_page_text(html: str, window: int = 2, min_block_chars: int = 80) -> str:
    """Return the text of the highest-scoring candidate segment (the first on ties) and its continuation segments."""
    page_lines, containers = extract_text_lines(html.removeprefix("\ufeff"))
    segments = list(_split_segments(page_lines, window))
    if not segments:
        return ""
    min_block_chars = min(min_block_chars, max(peak for _, peak in segments))
    best_segment = max(
        (
            lines
            for lines, peak in segments
            if peak >= min_block_chars or _has_headline(lines)
        ),
        key=_score_segment,
    )
    anchor_line = max(best_segment, key=_line_weight)
    continuation_indices = (
        set()
        if anchor_line.in_article
        else _find_continuation_segments(
            segments, best_segment, containers, min_block_chars
        )
    )
    selected_indices = [
        index
        for index, (lines, peak) in enumerate(segments)
        if lines is best_segment
        or index in continuation_indices
        or (
            max(lines, key=_line_weight).box == anchor_line.box
            and (peak >= min_block_chars or anchor_line.in_article)
        )
    ]
    article_lines = [line for index in selected_indices for line in segments[index][0]]
    # Deduplicate a headline selected both as its own segment and as the prefix of the next one.
    article_lines = [
        line
        for line, previous in zip(article_lines, [None, *article_lines])
        if line is not previous
    ]
    if anchor_line.in_article:
        article_lines = [line for line in article_lines if line.box == anchor_line.box]
    elif selected_indices[0] not in continuation_indices or _has_headline(
        segments[selected_indices[0]][0]
    ):
        article_lines = _trim_to_headline(article_lines)
    return "\n".join(line.text for line in article_lines if line.text)


def _find_continuation_segments(
    segments: list[tuple[list[Line], int]],
    best_segment: list[Line],
    containers: dict[int, Container],
    min_block_chars: int,
) -> set[int]:
    """Return the indices of the other segments that belong to the same article as ``best_segment``.

    The article runs from its headline to the last segment in its container that reaches ``min_block_chars``. Inside a
    ``<main>`` or ``<section>`` element, it also includes segments before the headline that reach the threshold, and
    short trailing segments. Nested ``<article>`` elements are treated as separate content and excluded.
    """
    anchor_lines = [max(lines, key=_line_weight) for lines, _ in segments]
    best_index = next(
        index for index, (lines, _) in enumerate(segments) if lines is best_segment
    )
    start_index = next(
        (
            index
            for index in range(best_index, -1, -1)
            if _has_headline(segments[index][0])
        ),
        0,
    )
    headline = next(
        (line for line in segments[start_index][0] if line.is_headline), None
    )
    candidate_ids, semantic_ids = _find_article_containers(
        containers, anchor_lines[best_index], headline, anchor_lines
    )
    candidate_indices = [
        index
        for index, line in enumerate(anchor_lines)
        if line.box in candidate_ids and not line.in_article
    ]
    semantic_indices = {
        index for index in candidate_indices if anchor_lines[index].box in semantic_ids
    }
    confirmed_indices = [
        best_index,
        *(
            index
            for index in candidate_indices
            if segments[index][1] >= min_block_chars
            and (index >= start_index or index in semantic_indices)
        ),
    ]
    if headline and start_index in candidate_indices:
        confirmed_indices.append(start_index)
    first = min(confirmed_indices)
    last = max([*confirmed_indices, *semantic_indices])
    return {index for index in candidate_indices if first <= index <= last} - {
        best_index
    }


def _find_article_containers(
    containers: dict[int, Container],
    anchor_line: Line,
    headline: Line | None,
    anchor_lines: list[Line],
) -> tuple[set[int], set[int]]:
    """Return the ids of the containers that may hold the article around ``anchor_line``, and the subset marked up as content."""
    ancestors = [anchor_line.box]
    while ancestors[-1]:
        ancestors.append(containers[ancestors[-1]].parent)
    ancestor_tags = [containers[container_id].name for container_id in ancestors]
    # For each container, the distance from the anchor line's container up to their lowest common ancestor.
    distances = {
        container_id: distance for distance, container_id in enumerate(ancestors)
    }
    for container_id, container in containers.items():
        distances.setdefault(container_id, distances[container.parent])

    if "main" in ancestor_tags:
        max_distance = ancestor_tags.index("main")
    elif headline:
        max_distance = distances[headline.box]
        # Containers that share only the page root with the headline's container do not belong to that headline.
        if (
            max_distance
            and ancestor_tags[max_distance] in ("", "body")
            and headline.box != ancestors[max_distance]
        ):
            max_distance -= 1
    else:
        max_distance = min(
            filter(None, (distances[line.box] for line in anchor_lines)), default=0
        )
    candidate_ids = {
        container_id
        for container_id, distance in distances.items()
        if distance <= max_distance
    }
    if "main" in ancestor_tags:
        return candidate_ids, candidate_ids

    # A <section> is part of a larger document, so its sibling sections belong to the same article.
    parent_ids = candidate_ids | {
        containers[container_id].parent
        for container_id in ancestors
        if containers[container_id].name == "section"
    }
    section_ids = set()
    for container_id, container in containers.items():
        if container.parent in section_ids or (
            container.name == "section" and container.parent in parent_ids
        ):
            section_ids.add(container_id)
    return candidate_ids | section_ids, section_ids


def _split_segments(lines: list[Line], window: int) -> Iterator[tuple[list[Line], int]]:
    """Yield the lines of each run of nonzero block sums, together with the run's peak sum.

    A standalone headline is also prepended to the following segment.
    """
    prefix_sums = [0] * window + list(
        accumulate([*map(_line_weight, lines), *[0] * window])
    )
    block_sums = [
        upper - lower for lower, upper in zip(prefix_sums, prefix_sums[window:])
    ]
    start, pending_headline = None, []
    for index, block_sum in enumerate(block_sums):
        if block_sum and start is None:
            start = index
        elif not block_sum and start is not None:
            segment = lines[start : index - window + 1]
            yield pending_headline + segment, max(block_sums[start:index])
            start = None
            pending_headline = (
                segment
                if len(segment) == 1
                and segment[0].is_headline
                and not segment[0].in_article
                else []
            )


def _line_weight(line: Line) -> int:
    if line.own_chars < _MIN_NON_LINK_RATIO * len(line.text):
        return 0
    return line.own_chars * (_ARTICLE_WEIGHT if line.in_article else 1)


def _has_headline(lines: list[Line]) -> bool:
    return any(line.is_headline for line in lines)


def _score_segment(lines: list[Line]) -> int:
    return sum(map(_line_weight, lines)) * (
        _HEADLINE_WEIGHT if _has_headline(lines) else 1
    )


def _trim_to_headline(lines: list[Line]) -> list[Line]:
    """Drop the lines before the headline if they are all from other containers and weigh less than the rest."""
    headline_index = next(
        (index for index, line in enumerate(lines) if line.is_headline), 0
    )
    is_prefix_external = all(
        line.box != lines[headline_index].box for line in lines[:headline_index]
    )
    return (
        lines[headline_index:]
        if is_prefix_external
        and _score_segment(lines[:headline_index])
        < sum(map(_line_weight, lines[headline_index:]))
        else lines
    )
