"""Extract the main text of web pages using tag-path ratios.

Text blocks that share a tag path have the same role in a page, and article blocks tend to be long and
punctuated. The method follows Wu et al., "Web News Extraction via Path Ratios" (2013):

1. Aggregate text length and punctuation per path, and divide by the path's node count.
2. Smooth both ratios over neighbouring blocks, weighting them by proximity in the tree.
3. Combine them into one score per path.
4. Keep the paths that reach a fraction of the best score, plus the headings and lists between their blocks.

Elements marked up as menus, footers, adverts or comments are excluded as boilerplate before scoring.
"""

import math
import re
from collections import defaultdict
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from lodgelake.llm.html_blocks import HEADINGS, Block, Element, Page, parse_page
from lodgelake.llm.tasks import text_or_empty, with_computed

# Tags and class, id and role tokens that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright disclaimer discussion footer gdpr header masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply respond share
    sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
_SECTION_TAGS = frozenset(
    "article aside body center details div form main section".split()
)

_PUNCTUATION = re.compile("[.,;:!?…。，、；：！？،؛؟।]")
_SMOOTHING_KERNEL = {
    distance: math.exp(-(distance**2) / 2) for distance in range(-2, 3)
}
# Smoothing weight for a neighbour in another section, and score multiplier for a block inside an article element.
_DISTANT_WEIGHT, _ARTICLE_WEIGHT = 0.05, 4.0
_MAX_LINK_DENSITY = 0.5


def extract_main_text(
    pages: DataFrame, html: str = "html", threshold: float = 0.6
) -> DataFrame:
    """Add `text`, the article's blocks joined by single spaces, and `n_chars`, its length in code points.

    Each page is processed independently and in full, without a shuffle, so duplicate rows are preserved. Null or
    empty markup, and pages without an article, produce empty text. Paths that tie for the best score are all kept.
    Existing `text` and `n_chars` columns are replaced; all other columns pass through.
    """

    def extract_batch(html_batch: pa.Array):
        texts = [extract_article(page, threshold) for page in html_batch.to_pylist()]
        return texts, [len(text) for text in texts]

    return with_computed(
        pages, text_or_empty(html), extract_batch, "text string, n_chars long"
    )


def extract_article(html: str, threshold: float = 0.6) -> str:
    """Extract one page's article text. A path is content if it scores at least `threshold` times the best score."""
    page = parse_page(html)
    sections = _find_enclosing_sections(page)
    candidates = _filter_boilerplate(page)
    scores = _score_paths(page, candidates, sections)
    min_score = threshold * max(scores.values(), default=0)
    content = [
        i for i in candidates if scores[page.blocks[i].element.path] >= min_score > 0
    ]
    return " ".join(
        page.blocks[i].text
        for i in _expand_content_blocks(page, content, candidates, sections)
    )


def _find_enclosing_sections(page: Page) -> dict[Element, Element]:
    """Map each element to its nearest enclosing section, which may be the element itself."""
    sections = {}
    for element in page.elements:
        sections[element] = (
            element if element.tag in _SECTION_TAGS else sections[element.parent]
        )
    return sections


def _filter_boilerplate(page: Page) -> list[int]:
    """Return the indices of the blocks that are not marked up as boilerplate."""
    offsets = [0, *accumulate(len(block.text) for block in page.blocks)]
    main_containers = set()
    for element in reversed(page.elements):
        if element.tag in ("h1", "main") or element in main_containers:
            main_containers.update((element, element.parent))

    boilerplate = set()
    article_headers = set()
    in_article = set()
    for element in page.elements[1:]:
        if element.parent in in_article or _is_article_element(element):
            in_article.add(element)
        markers = (_BOILERPLATE_NAMES & element.names) | (
            _BOILERPLATE_TAGS & {element.tag}
        )
        # A form or "with-sidebar" layout wrapping the page is not boilerplate, nor is an article tagged "social".
        text_fraction = (offsets[element.last + 1] - offsets[element.first]) / max(
            offsets[-1], 1
        )
        contains_article = element in main_containers and (
            text_fraction > 0.5 or element.tag in ("article", "main")
        )
        wraps_page = element.tag in ("div", "form") and text_fraction == 1
        if element.parent in boilerplate or (
            markers and not contains_article and not wraps_page
        ):
            boilerplate.add(element)
            starts_header = (
                markers == {"header"}
                and element.parent in in_article
                and element.parent not in boilerplate
            )
            if starts_header or (element.parent in article_headers and not markers):
                article_headers.add(element)
    return [
        i
        for i, (element, _, _) in enumerate(page.blocks)
        if element not in boilerplate
        or (element in article_headers and element.tag in HEADINGS)
    ]


def _score_paths(
    page: Page, candidates: list[int], sections: dict[Element, Element]
) -> dict[int, float]:
    """Score each path by smoothing and combining its text and punctuation ratios."""
    blocks = [page.blocks[i] for i in candidates]
    blocks_by_path = defaultdict(list)
    for block in blocks:
        blocks_by_path[block.element.path].append(block)
    ratios = {
        path: _density_ratios(path_blocks)
        for path, path_blocks in blocks_by_path.items()
    }
    weights = _article_weights(page, blocks, sections)

    scores = defaultdict(float)
    for i, (element, _, _) in enumerate(blocks):
        text_sum = punctuation_sum = weight_sum = 0.0
        for distance, weight in _SMOOTHING_KERNEL.items():
            if 0 <= i + distance < len(blocks):
                neighbour = blocks[i + distance].element
                if (
                    neighbour.path != element.path
                    and sections[neighbour] is not sections[element]
                ):
                    weight *= _DISTANT_WEIGHT
                text_sum += weight * ratios[neighbour.path][0]
                punctuation_sum += weight * ratios[neighbour.path][1]
                weight_sum += weight
        # Factor in the path's own text ratio again so that a short label cannot score well on its neighbours alone.
        score = (
            ratios[element.path][0]
            * text_sum
            / weight_sum
            * (1 + punctuation_sum / weight_sum)
        ) ** (1 / 3)
        scores[element.path] += (
            weights[element] * score / len(blocks_by_path[element.path])
        )
    return scores


def _density_ratios(blocks: list[Block]) -> tuple[float, float]:
    """Return a path's non-link characters and punctuation marks per node.

    The node count is the geometric mean of the block count and the distinct parent count: an article's paragraphs
    share a parent, while each comment or teaser has its own.
    """
    num_nodes = math.sqrt(len(blocks) * len({block.element.parent for block in blocks}))
    total_chars = sum(len(block.text) for block in blocks)
    non_link_chars = total_chars - sum(block.linked for block in blocks)
    punctuation_count = sum(len(_PUNCTUATION.findall(block.text)) for block in blocks)
    return (
        non_link_chars / num_nodes,
        punctuation_count * non_link_chars / total_chars / num_nodes,
    )


def _article_weights(
    page: Page, blocks: list[Block], sections: dict[Element, Element]
) -> dict[Element, float]:
    """Return element weights, boosted once inside an article element and once inside a headline's section."""
    headline_sections = {
        sections[block.element] for block in blocks if block.element.tag == "h1"
    }
    flags = {page.elements[0]: (False, False)}
    for element in page.elements[1:]:
        in_article, under_headline = flags[element.parent]
        flags[element] = (
            in_article or _is_article_element(element),
            under_headline or element in headline_sections,
        )
    return {
        element: _ARTICLE_WEIGHT ** sum(element_flags)
        for element, element_flags in flags.items()
    }


def _expand_content_blocks(
    page: Page, content: list[int], candidates: list[int], sections: dict
) -> list[int]:
    """Return the content block indices plus those of nearby headings, list items, cells and short paragraphs."""
    if not content:
        return []
    body, selected = page.elements[0], set(content)
    content_sections = {sections[page.blocks[i].element] for i in content} - {body}
    section_paths = {section.path for section in content_sections}
    for element in page.elements:
        if element.tag == "article" and element.first <= content[0] <= element.last:
            content_sections.add(element)
    headline = max(
        (
            i
            for i in candidates
            if i < content[0] and page.blocks[i].element.tag == "h1"
        ),
        default=None,
    )

    def is_content(index: int) -> bool:
        element, text, link_chars = page.blocks[index]
        if (
            index in selected
            or index == headline
            or (element.tag in HEADINGS and index + 1 in selected)
        ):
            return True
        if link_chars > _MAX_LINK_DENSITY * len(text):
            return False
        in_content_section = (
            sections[element] in content_sections
            or sections[element].path in section_paths
        )
        return in_content_section or (
            element.tag not in _SECTION_TAGS and content[0] < index < content[-1]
        )

    return list(filter(is_content, candidates))


def _is_article_element(element: Element) -> bool:
    return element.tag in ("article", "main") or not element.names.isdisjoint(
        ("article", "entry", "post", "story")
    )
