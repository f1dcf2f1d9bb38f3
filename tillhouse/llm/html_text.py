"""Main-text extraction using tag-path ratios (based on Wu et al., CIKM 2013).

Text blocks with the same tag path serve the same role in a page, and an article's path has far more text and
punctuation per block than the paths of menus or notices. For each page:

1. Sum non-link text and punctuation per path, normalised by its block count. Markup provides additional signals:
   boilerplate is excluded, and paths far from the article or its headline are down-weighted.
2. Smooth both ratios over the path tree, so that headings, lists and quotes inherit from neighbouring paragraphs,
   while little propagates between layout containers.
3. Combine the ratios by their geometric mean, and select the paths that reach a given fraction of the top score.
"""

import math
import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.batches import to_python_strings, slices
from tillhouse.llm.html_blocks import HEADING_TAGS, TextBlock, Element, parse_blocks

THRESHOLD = 0.45

_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
# Words in class names and ids that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset("""
    ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies copyright disclaimer discussion disqus foot footer gdpr login masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo recommended related replies reply share sharing side
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget
""".split())
_PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote dd dl dt figcaption figure hgroup li ol p pre ul".split()
)
_TABLE_TAGS = frozenset("caption table tbody td tfoot th thead tr".split())

# Decay factors applied when a ratio propagates between a path and its parent.
_THROUGH_PROSE = 0.98
_THROUGH_SECTION = 0.85
_THROUGH_BOX = 0.3
# Lower bound on the weight for proximity to the headline.
_FAR_FROM_HEADLINE_WEIGHT = 0.15
# Weights for paths outside a marked article: by default, and when the headline is also outside (as with teasers).
_OUTSIDE_ARTICLE = 0.005
_OUTSIDE_WITH_HEADLINE = 0.5

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_PUNCTUATION = ".,;:!?。，、；：！？،؟।"


@dataclass(eq=False)
class _Path:
    tag: str
    parent: "_Path | None"
    is_furniture: bool = False
    in_article: bool = False
    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    punctuation: int = 0

    @property
    def is_eligible(self) -> bool:
        is_link_list = self.tag != "h1" and _is_mostly_links(
            self.link_chars, self.chars
        )
        return self.blocks > 0 and not self.is_furniture and not is_link_list


def extract_main_text(pages: DataFrame, *, threshold: float = THRESHOLD) -> DataFrame:
    """Return each row's ``page_id``, ``url``, the main ``text`` of its full ``html``, and that text's ``n_chars``.

    Blocks are joined with newlines. Null, empty and boilerplate-only pages produce empty text. Rows are processed
    independently, without a shuffle, so null or duplicate ids and URLs pass through. Paths with tied scores are
    selected together. Pages may be of any length, other columns are ignored regardless of their names, and empty input
    produces empty output.
    """

    def extract_batches(batches):
        for batch in slices(batches, column="html"):
            texts = [
                extract_page_text(page, threshold)
                for page in to_python_strings(batch["html"])
            ]
            yield batch.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )

    inputs = pages.selectExpr(
        "page_id",
        "CAST(url AS string) AS url",
        "coalesce(CAST(html AS string), '') AS html",
    )
    extracted = inputs.mapInArrow(
        extract_batches, inputs.withColumnRenamed("html", "text").schema.toNullable()
    )
    return extracted.selectExpr("*", "bigint(length(text)) AS n_chars")


def extract_page_text(page: str, threshold: float = THRESHOLD) -> str:
    """Return the text of the blocks whose path scores at least ``threshold`` times the page's top score."""
    elements, blocks = parse_blocks(page)
    path_by_element = _build_tag_paths(elements, blocks)
    # Treat list items that are mostly links as navigation, even if they share a path with the article's own lists.
    blocks = [
        block
        for block in blocks
        if block.element.tag != "li"
        or not _is_mostly_links(block.link_chars, len(block.text))
    ]
    for block in blocks:
        path = path_by_element[block.element]
        path.blocks += 1
        path.chars += len(block.text)
        path.link_chars += block.link_chars
        path.punctuation += sum(map(block.text.count, _PUNCTUATION))
    scores = _score_paths(list(dict.fromkeys(path_by_element.values())))
    min_score = threshold * max(scores.values(), default=0)
    return "\n".join(
        block.text
        for block in blocks
        if scores.get(path_by_element[block.element], -1) >= min_score
    )


def _score_paths(paths: list[_Path]) -> dict[_Path, float]:
    """Return the combined score of each eligible path. ``paths`` must list parents before their children."""
    eligible = [path for path in paths if path.is_eligible]
    has_article = any(path.in_article for path in eligible)
    headlines = _find_headline(
        paths,
        [
            path
            for path in eligible
            if path.tag == "h1" or (path.tag == "h2" and path.in_article == has_article)
        ],
    )
    proximity = _smooth_ratios(paths, dict.fromkeys(headlines, 1.0))
    outside_weight = (
        _OUTSIDE_ARTICLE
        if all(path.in_article for path in headlines)
        else _OUTSIDE_WITH_HEADLINE
    )
    weights = {
        path: max(proximity[path], _FAR_FROM_HEADLINE_WEIGHT)
        * (1 if path.in_article == has_article else outside_weight)
        / math.sqrt(path.blocks)
        for path in eligible
    }
    text_ratios = _smooth_ratios(
        paths,
        {
            path: (path.chars - path.link_chars) * weight
            for path, weight in weights.items()
        },
    )
    punct_ratios = _smooth_ratios(
        paths,
        {path: (path.punctuation + 1) * weight for path, weight in weights.items()},
    )
    scores = {
        path: math.sqrt(text_ratios[path] * punct_ratios[path]) for path in eligible
    }
    # Boost the headline, which is often just outside the container that holds the article's paragraphs.
    return scores | {
        path: min(scores[path] / _THROUGH_BOX, max(scores.values()))
        for path in headlines
    }


def _find_headline(paths: list[_Path], headings: list[_Path]) -> list[_Path]:
    """Return the heading with the most nearby text, if any.

    Headings inside an article take priority, and an ``h1`` may be one container away without penalty.
    """
    if len(headings) < 2:
        return headings
    nearby_text = _smooth_ratios(
        paths,
        {
            path: path.chars / math.sqrt(path.blocks)
            for path in paths
            if path.is_eligible
        },
    )
    tag_weights = {"h1": 1 / _THROUGH_BOX, "h2": _THROUGH_SECTION}
    return [
        max(
            headings,
            key=lambda path: (
                path.in_article,
                nearby_text[path] * tag_weights[path.tag],
            ),
        )
    ]


def _is_mostly_links(link_chars: int, total_chars: int) -> bool:
    return 3 * link_chars > 2 * total_chars


def _smooth_ratios(
    paths: list[_Path], ratios: dict[_Path, float]
) -> dict[_Path, float]:
    """Propagate ratios through the path tree, decaying at each edge, and return the maximum that reaches each path."""
    smoothed = dict.fromkeys(paths, 0.0) | ratios
    for path in paths[:0:-1]:
        decay = (
            _THROUGH_PROSE
            if path.tag in _PROSE_TAGS or path.parent.in_article
            else _get_container_weight(path)
        )
        smoothed[path.parent] = max(smoothed[path.parent], smoothed[path] * decay)
    for path in paths[1:]:
        decay = (
            _THROUGH_PROSE
            if path.tag in _PROSE_TAGS or path.tag in _TABLE_TAGS
            else _get_container_weight(path)
        )
        smoothed[path] = max(smoothed[path], smoothed[path.parent] * decay)
    return smoothed


def _get_container_weight(path: _Path) -> float:
    return (
        _THROUGH_SECTION
        if path.parent.in_article and path.tag in ("section", "header")
        else _THROUGH_BOX
    )


def _build_tag_paths(
    elements: list[Element], blocks: list[TextBlock]
) -> dict[Element, _Path]:
    """Map each element to its tag path. A segment is a tag plus its class words, so numbered classes share a path."""
    wrappers = _find_content_wrappers(elements, blocks)
    path_by_element = {elements[0]: _Path("", None)}
    path_cache = {}
    for element in elements[1:]:
        parent, attributes = path_by_element[element.parent], element.attributes
        if parent.is_furniture:
            path_by_element[element] = parent
            continue
        classes, ids = (
            _split_name_words(attributes.get(attribute, ""))
            for attribute in ("class", "id")
        )
        tag = (
            "header"
            if "header" in classes + ids and element.tag == "div"
            else element.tag
        )
        is_likely_boilerplate = (
            tag == "form"
            or (tag == "header" and not parent.in_article)
            or not _BOILERPLATE_NAMES.isdisjoint(classes)
            # Ignore heading ids and long ids, which are often generated from a heading or section title.
            or (
                tag not in HEADING_TAGS
                and len(ids) < 3
                and not _BOILERPLATE_NAMES.isdisjoint(ids)
            )
        )
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or attributes.get("role") in _BOILERPLATE_ROLES
            or (is_likely_boilerplate and element not in wrappers)
        )
        segment = (
            tag,
            parent,
            is_boilerplate,
            parent.in_article or _is_article_element(element),
        )
        path_by_element[element] = path_cache.setdefault(
            (classes, *segment), _Path(*segment)
        )
    return path_by_element


def _split_name_words(names: str) -> tuple[str, ...]:
    return (
        tuple(word.lower() for word in _NAME_WORD_PATTERN.findall(names))
        if names
        else ()
    )


def _is_article_element(element: Element) -> bool:
    attributes = element.attributes
    return (
        element.tag in ("article", "main")
        or attributes.get("role") == "main"
        or attributes.get("itemprop") == "articleBody"
    )


def _find_content_wrappers(
    elements: list[Element], blocks: list[TextBlock]
) -> set[Element]:
    """Return the elements that contain most of the non-link text as well as the first ``h1`` or article.

    These are never classified as boilerplate because of their class or id.
    """
    char_counts = Counter()
    for block in blocks:
        char_counts[block.element] += len(block.text) - block.link_chars
    for element in elements[:0:-1]:
        char_counts[element.parent] += char_counts[element]
    wrappers = set()
    for is_landmark in (lambda element: element.tag == "h1", _is_article_element):
        element = next(filter(is_landmark, elements), None)
        while element:
            if 2 * char_counts[element] > char_counts[elements[0]]:
                wrappers.add(element)
            element = element.parent
    return wrappers
