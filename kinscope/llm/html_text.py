"""Main content extraction from HTML using text-to-tag ratios (Weninger, Hsu and Han, WWW 2010).

Article content has a high text-to-tag ratio, while boilerplate has a low one. Per-line ratios are
smoothed with a Gaussian kernel, so that short lines inside an article are boosted by their
neighbours, and then split into two clusters. The upper cluster is the content. The region with the
most content is extracted in full, which preserves the article's title and short paragraphs.

Link text and text marked up as boilerplate (menus, adverts, etc.) do not count towards the ratios.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import char_length

from kinscope.llm.arrays import lengths_to_offsets, slice_text_batches
from kinscope.llm.html_lines import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    Element,
    ElementSignature,
    Line,
    parse_lines,
)

SMOOTHING_LINES = 1.0
# Score multiplier for the region that contains the first content line after the page title.
TITLE_WEIGHT = 4
# A box inside the article is treated as a teaser or advert if its link density exceeds this.
BOX_LINK_DENSITY_THRESHOLD = 0.5
_ARTICLE_TAGS = ("article", "main")
_BOX_TAGS = ("div", "td")
_KERNEL_RADIUS = round(3 * SMOOTHING_LINES)
_KERNEL = np.exp(
    -0.5 * (np.arange(-_KERNEL_RADIUS, _KERNEL_RADIUS + 1) / SMOOTHING_LINES) ** 2
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return (page_id, url, text, n_chars) for each row, including duplicates, without a shuffle.

    `text` contains the article's blocks in page order, one per line, with character references
    decoded and whitespace collapsed. It is empty if the HTML is null or has no article.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            texts = [
                extract_article_text(html or "") for html in batch["text"].to_pylist()
            ]
            yield batch.set_column(2, "text", pa.array(texts, pa.string()))

    html_df = pages.selectExpr("bigint(page_id)", "string(url)", "string(html) AS text")
    extracted_df = html_df.mapInArrow(
        extract_batches, "page_id bigint, url string, text string"
    )
    return extracted_df.withColumn("n_chars", char_length("text").cast("bigint"))


def extract_article_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    lines, elements = parse_lines(html)
    if not lines:
        return ""
    chars, link_chars, tag_counts = np.array(
        [(len(line.text), line.link_chars, line.tags) for line in lines]
    ).T
    is_heading = np.array([line.kind.tag in HEADING_TAGS for line in lines])
    is_boilerplate = _boilerplate_mask(elements, chars - link_chars, is_heading)
    is_boilerplate |= _secondary_article_mask(
        elements, ~is_boilerplate & (chars > link_chars), is_heading
    )
    prose_chars = np.where(is_boilerplate, 0, chars - link_chars)
    in_article = _element_line_mask(
        [e for e in elements if e.tag in _ARTICLE_TAGS], len(lines)
    )
    prose_chars = (
        prose_chars * in_article if prose_chars[in_article].any() else prose_chars
    )
    if not prose_chars.any():
        return ""
    ratios = smooth(prose_chars / np.maximum(tag_counts, 1))
    # Use a log scale so that one very long paragraph does not dominate the clustering.
    log_ratios = np.where(prose_chars > 0, np.log1p(ratios), 0)
    content_chars = np.where(
        log_ratios >= cluster_threshold(log_ratios), prose_chars, 0
    )
    start, end = _find_main_region(lines, elements, content_chars, prose_chars > 0)
    sections = [
        e
        for e in elements
        if start < e.start and e.end <= end and e.tag in CONTAINER_TAGS
    ]
    boxes = [section for section in sections if section.tag == "div"]
    is_dropped = is_boilerplate | _link_list_mask(
        boxes, chars, link_chars * ~is_heading
    )
    is_dropped |= _heading_only_section_mask(sections, is_heading, ~is_dropped, start)
    return "\n".join(lines[i].text for i in range(start, end) if not is_dropped[i])


def smooth(values: np.ndarray) -> np.ndarray:
    """Apply Gaussian smoothing with zero padding at both ends."""
    return np.convolve(values, _KERNEL / _KERNEL.sum())[_KERNEL_RADIUS:-_KERNEL_RADIUS]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the minimum of the upper cluster in the optimal 2-means split of `values`."""
    sorted_values = np.sort(values)
    if len(sorted_values) == 1:
        return sorted_values[0]
    lower_sizes = np.arange(1, len(sorted_values))
    cum_deviation = np.cumsum(sorted_values - sorted_values.mean())[:-1]
    return sorted_values[
        1
        + np.argmax(
            cum_deviation**2 / (lower_sizes * (len(sorted_values) - lower_sizes))
        )
    ]


def _boilerplate_mask(
    elements: Sequence[Element], prose_chars: np.ndarray, is_heading: np.ndarray
) -> np.ndarray:
    """Return a mask of the lines inside elements marked up as boilerplate."""
    line_count = len(prose_chars)
    boilerplate = [element for element in elements if element.furniture_names]
    unmarked = [element for element in elements if not element.furniture_names]
    in_article = _element_line_mask(
        [element for element in unmarked if element.tag in _ARTICLE_TAGS], line_count
    )
    # A title inside the article's own header is content, not boilerplate.
    article_headers = [
        e
        for e in boilerplate
        if e.furniture_names == {"header"} and in_article[e.start]
    ]
    other_boilerplate = [
        e
        for e in boilerplate
        if e.furniture_names != {"header"} or not in_article[e.start]
    ]

    char_offsets = lengths_to_offsets(prose_chars)
    is_boilerplate = _element_line_mask(other_boilerplate, line_count)
    is_landmark = in_article | _element_line_mask(
        [e for e in unmarked if e.tag == "h1"], line_count
    )

    def is_wrapper(element: Element) -> bool:
        contains_most_text = (
            2 * (char_offsets[element.end] - char_offsets[element.start])
            > char_offsets[-1]
        )
        contains_article = is_landmark[element.start : element.end].any()
        return element.tag in CONTAINER_TAGS and contains_most_text and contains_article

    # Some pages wrap all content in a form, or in an element named after boilerplate it contains.
    if is_boilerplate[is_landmark].all():
        is_boilerplate = _element_line_mask(
            [e for e in other_boilerplate if not is_wrapper(e)], line_count
        )
    return is_boilerplate | (
        _element_line_mask(article_headers, line_count) & ~is_heading
    )


def _secondary_article_mask(
    elements: Sequence[Element], is_prose: np.ndarray, is_heading: np.ndarray
) -> np.ndarray:
    """Return a mask of the lines in `article` elements beside or nested in the main article.

    HTML uses such elements for reader comments and teasers. No lines are flagged unless exactly
    one article has both an `h1` and its own body text.
    """
    articles = [element for element in elements if element.tag == "article"]
    if len(articles) < 2:
        return np.zeros_like(is_prose)
    article_ids = np.zeros(len(is_prose), int)
    for article_id, article in enumerate(articles, 1):
        article_ids[article.start : article.end] = article_id
    titled_ids = {
        article_ids[e.start] for e in elements if e.tag == "h1" and is_prose[e.start]
    }
    main_ids = titled_ids.intersection(article_ids[is_prose & ~is_heading]) - {0}
    return ~np.isin(article_ids, [0, *main_ids]) & (len(main_ids) == 1)


def _find_main_region(
    lines: Sequence[Line],
    elements: Sequence[Element],
    content_chars: np.ndarray,
    is_prose: np.ndarray,
) -> tuple[int, int]:
    """Return the [start, end) line range of the region that directly contains the most content."""
    regions = [Element(ElementSignature(), frozenset(), 0, len(lines))]
    regions += [
        e
        for e in elements
        if e.tag in CONTAINER_TAGS and e.end - e.start > (e.tag in _BOX_TAGS)
    ]
    region_ids = np.zeros(len(lines), int)
    for region_id, region in enumerate(regions):
        region_ids[region.start : region.end] = region_id
    scores = np.bincount(region_ids, content_chars, len(regions))
    is_title = is_prose & [line.kind.tag in HEADING_TAGS for line in lines]
    h1_indices = [i for i in np.flatnonzero(is_title) if lines[i].kind.tag == "h1"]
    if h1_indices:
        indices_after_title = h1_indices[-1] + np.flatnonzero(
            (content_chars * ~is_title)[h1_indices[-1] :]
        )
        scores[region_ids[indices_after_title[:1]]] *= TITLE_WEIGHT
    best_region = regions[scores.argmax()]
    enclosing = [
        region
        for region in regions
        if region.start <= best_region.start and best_region.end <= region.end
    ]
    if articles := [region for region in enclosing if region.tag == "article"]:
        titled_articles = [
            e for e in articles if any(e.start <= i < e.end for i in h1_indices)
        ]
        article = (titled_articles or articles)[-1]
        return article.start, article.end

    # Trim leading and trailing boxes unless they match the signature of the article's paragraphs.
    prose_indices = np.flatnonzero(is_prose & (region_ids == scores.argmax()))
    paragraph_kind = lines[prose_indices[content_chars[prose_indices].argmax()]].kind
    body_indices = [
        i
        for i in prose_indices
        if lines[i].kind == paragraph_kind or lines[i].kind.tag not in _BOX_TAGS
    ]
    start, end = body_indices[0], body_indices[-1] + 1
    # An article may continue in nested sections or in other regions of the same class.
    for region in (region for region, score in zip(regions, scores) if score):
        is_nested_section = (
            region.tag == "section"
            and best_region.start < region.start < best_region.end
        )
        is_same_kind = region.kind == best_region.kind and (
            best_region.kind.classes or best_region.tag == "section"
        )
        if is_nested_section or (is_same_kind and region is not best_region):
            start, end = min(start, region.start), max(end, region.end)
    enclosing_starts = [
        region.start
        for region in enclosing[-2:]
        if region.tag not in ("", "body", "html")
    ]
    start = max(
        (i for i in h1_indices if min(enclosing_starts, default=start) <= i <= start),
        default=start,
    )
    if start and is_title[start - 1] and not is_title[start]:
        start -= 1
    return start, end


def _link_list_mask(
    boxes: Sequence[Element], chars: np.ndarray, link_chars: np.ndarray
) -> np.ndarray:
    """Return a mask of consecutive link lines and of lines in boxes with a high link density."""
    is_link = np.r_[False, link_chars > 0.8 * chars, False]
    cum_link_excess = np.r_[
        0, np.cumsum(link_chars - BOX_LINK_DENSITY_THRESHOLD * chars)
    ]
    link_dense_boxes = [
        box for box in boxes if cum_link_excess[box.end] > cum_link_excess[box.start]
    ]
    return (is_link[1:-1] & (is_link[:-2] | is_link[2:])) | _element_line_mask(
        link_dense_boxes, len(chars)
    )


def _heading_only_section_mask(
    sections: Sequence[Element], is_heading: np.ndarray, is_kept: np.ndarray, start: int
) -> np.ndarray:
    """Return a line mask of sections with only headings left after filtering, e.g. related links.

    Headings before the first body text of the article at `start` are kept as its title.
    """
    cum_body = lengths_to_offsets(~is_heading)
    cum_kept = lengths_to_offsets(is_kept & ~is_heading)
    heading_only_sections = [
        section
        for section in sections
        if cum_body[section.end] > cum_body[section.start]
        and cum_kept[section.end] == cum_kept[section.start] > cum_kept[start]
    ]
    return _element_line_mask(heading_only_sections, len(is_kept))


def _element_line_mask(elements: Sequence[Element], line_count: int) -> np.ndarray:
    depth_deltas = np.zeros(line_count + 1, int)
    for element in elements:
        depth_deltas[element.start] += 1
        depth_deltas[element.end] -= 1
    return depth_deltas.cumsum()[:-1] > 0
