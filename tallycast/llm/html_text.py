"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han 2010).

Prose has many characters per tag, while menus have few. Per-line ratios are smoothed with a Gaussian
kernel, and the lines are clustered into dense and sparse groups. The dense lines locate the article.
That region is then expanded to the boundaries of its enclosing element to include the headline and
short paragraphs. Link text and text marked up as boilerplate (menus, ads, comments) do not contribute
to the ratios.
"""

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallycast.llm.arrays import sizes_to_offsets
from tallycast.llm.frames import make_arrow_udf
from tallycast.llm.html_lines import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    PROSE_TAGS,
    Element,
    Line,
    LineParser,
)

# Weight multiplier for dense text in an element that is marked up as the article or contains the headline.
ARTICLE_BONUS = 4
MAX_LINK_DENSITY = 0.8


def _find_boilerplate(
    elements: Sequence[Element], lines: Sequence[Line]
) -> set[Element]:
    """Return boilerplate elements and their descendants.

    If an `<article>` contains the headline, everything outside it is also boilerplate.
    """
    cumulative_chars = sizes_to_offsets([len(line.text) for line in lines])
    cumulative_headlines = sizes_to_offsets(
        [line.element.tag == "h1" for line in lines]
    )

    def count_in_element(prefix_sums: np.ndarray, element: Element) -> int:
        return prefix_sums[element.end_line] - prefix_sums[element.first_line]

    boilerplate, article_elements = set(), set()
    for element in elements:
        has_headline = count_in_element(cumulative_headlines, element) > 0
        # Some sites wrap the whole page in a form or in a class such as "with-sidebar".
        wraps_page = (
            has_headline
            and element.tag != "header"
            and 2 * count_in_element(cumulative_chars, element) > cumulative_chars[-1]
        )
        # By HTML convention, a nested article is a user comment.
        is_comment = (
            element.tag == "article"
            and element.parent in article_elements
            and not has_headline
        )
        if (
            element.parent in boilerplate
            or is_comment
            or (element.looks_like_furniture and not wraps_page)
        ):
            boilerplate.add(element)
        elif element.parent in article_elements or (
            element.tag == "article" and has_headline
        ):
            article_elements.add(element)
    return set(elements) - article_elements if article_elements else boilerplate


def smooth(ratios: np.ndarray, sigma: float) -> np.ndarray:
    """Apply Gaussian smoothing across neighbouring lines, with zero padding at both ends."""
    radius = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(ratios, kernel / kernel.sum())[radius : radius + len(ratios)]


def density_threshold(ratios: np.ndarray) -> float:
    """Return the boundary between two k-means clusters, with the sparse cluster's centroid fixed at 0."""
    threshold, previous = ratios.mean() / 2, None
    while threshold != previous:
        threshold, previous = ratios[ratios >= threshold].mean() / 2, threshold
    return threshold


def _map_to_containers(elements: Sequence[Element]) -> dict[Element, Element]:
    """Map each element to its enclosing article, falling back to the nearest multi-line container."""
    containers = {}
    for element in elements:
        parent_container = containers.get(element.parent, element)
        is_container = (
            element.tag in CONTAINER_TAGS and element.end_line - element.first_line > 1
        )
        starts_container = element.tag == "article" or is_container
        containers[element] = (
            element
            if starts_container and parent_container.tag != "article"
            else parent_container
        )
    return containers


def _find_content_regions(
    elements: Sequence[Element], lines: Sequence[Line], dense_indices: Sequence[int]
) -> list[Element]:
    """Return the container with the most dense text, plus matching siblings in case ads split the article."""
    containers = _map_to_containers(elements)
    weights = Counter()
    for i in dense_indices:
        weights[containers[lines[i].element]] += len(lines[i].text)
    boosted = {containers[line.element] for line in lines if line.element.tag == "h1"}
    boosted |= {element for element in weights if element.tag in ("article", "main")}
    best = max(
        weights,
        key=lambda element: weights[element]
        * (ARTICLE_BONUS if element in boosted else 1),
    )
    if not best.classes and best.tag not in ("article", "section"):
        return [best]
    sibling_key = (best.parent, best.tag, best.classes)
    return [
        element
        for element in elements
        if (element.parent, element.tag, element.classes) == sibling_key
    ]


def _is_link_list(line: Line) -> bool:
    return line.link_chars > MAX_LINK_DENSITY * len(
        line.text
    ) and line.element.tag not in HEADING_TAGS | {"p"}


def _fill_mask_gaps(mask: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(mask) & np.maximum.accumulate(mask[::-1])[::-1]


def extract_main_text(html: str | None, sigma: float = 1.0) -> str:
    """Extract a page's main text, one block per line. `sigma` is the smoothing standard deviation, in lines."""
    parser = LineParser()
    parser.feed(html or "")
    parser.close()
    lines = parser.lines
    boilerplate = _find_boilerplate(parser.elements, lines)
    is_eligible = np.array(
        [line.element not in boilerplate and not _is_link_list(line) for line in lines],
        bool,
    )
    if not is_eligible.any():
        return ""
    ratios = (
        np.array(
            [(len(line.text) - line.link_chars) / max(line.n_tags, 1) for line in lines]
        )
        * is_eligible
    )
    smoothed = smooth(ratios, sigma)
    is_dense = is_eligible & (smoothed >= density_threshold(smoothed[is_eligible]))

    is_content = np.zeros(len(lines), bool)
    is_prose = np.array([line.element.tag in PROSE_TAGS for line in lines])
    for region in _find_content_regions(
        parser.elements, lines, np.flatnonzero(is_dense).tolist()
    ):
        span = slice(region.first_line, region.end_line)
        # The body spans the whole page, so in that case only expand the region to prose elements.
        is_content[span] = (
            _fill_mask_gaps(is_dense[span]) | is_prose[span] | (region.tag != "body")
        )
    is_content &= is_eligible
    headline_indices = [
        i for i, line in enumerate(lines) if line.element.tag == "h1" and is_eligible[i]
    ]
    if not is_content[headline_indices].any():
        start = is_content.argmax()
        is_content[[i for i in headline_indices if i < start][-1:]] = True
    is_content |= _fill_mask_gaps(is_content) & is_prose & is_eligible
    return "\n".join(lines[i].text for i in np.flatnonzero(is_content))


def extract_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Add a `text` column with the main text extracted from each page's full `html`, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are
    joined with newlines. The text is empty if the page is null or contains only boilerplate.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(html.as_py(), sigma) for html in html_batch], pa.string()
        )

    return pages.withColumn("text", make_arrow_udf(extract_batch, "string")("html"))
