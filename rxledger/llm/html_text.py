"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

1. The standard library's parser streams a page's events, which are split into lines at block elements.
   Line breaks in the source are ignored, as many pages have none.
2. Each line gets a text-to-tag ratio. Link text is excluded, as is anything that the markup labels as
   boilerplate (menus, adverts, comments and the like). A partial keyword match, as in the class
   "sidebar-left", is overridden if the element contains the page's title and main text.
3. A Gaussian kernel smooths the ratios, so that each line's score also reflects its neighbours.
4. A threshold splits the smoothed ratios into two clusters of minimum variance. The upper cluster is
   dense text, and so is the lower one if the two are not well separated.
5. The elements that contain dense lines are selected, which also includes the adjacent headings and
   short paragraphs.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from rxledger.llm.tasks import map_column, sanitise_text

# HTML tags grouped by role.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
CONTAINER_TAGS = frozenset("article body center div html main section td".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre summary th".split()
)
GROUPING_TAGS = frozenset(
    "address details dl fieldset figure hgroup hr ol table tbody tfoot thead tr ul".split()
)
BLOCK_TAGS = BOILERPLATE_TAGS | CONTAINER_TAGS | PROSE_TAGS | GROUPING_TAGS
ROOT_TAGS = frozenset("html body".split())
SIBLING_CLOSED_TAGS = frozenset("dd dt li td th tr".split())

# Keywords in a class, id or ARIA role that indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr header
    masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo recommended
    related replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
# Words after one of these in a class name, as in "has-sidebar", describe the layout rather than the element.
QUALIFIER_WORDS = frozenset("and category has no tag with without".split())
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|(?<!-)visibility\s*:\s*hidden", re.IGNORECASE
)

# Weights for text outside an <article> or, if the page has none, outside the section containing its title.
OUTSIDE_ARTICLE_WEIGHT = 0.01
AWAY_FROM_TITLE_WEIGHT = 0.1
# A region is content if it has at least this fraction of the top-scoring region's dense text.
REGION_SHARE = 0.3
# Maximum number of wrapper elements between an article section and the full article.
WRAPPER_DEPTH = 4
# Text under a title that is shorter than this may be a site tagline, so it does not override a boilerplate hint.
MIN_CONTENT_CHARS = 200
# Clusters are treated as distinct only if their ratios differ by at least a factor of two.
MIN_CLUSTER_SEPARATION = math.log(2)


@dataclass(slots=True, eq=False)
class Element:
    """An open or closed HTML element, with the state it inherits from its ancestors."""

    tag: str
    # The tag and class of the nearest block, which may be this element, and that block's nearest container.
    block: str = ""
    style: str = ""
    container: Element | None = None
    article: Element | None = None
    # For an inline element, its enclosing block.
    holder: Element | None = None
    unseen: bool = False
    furniture: bool = False
    in_form: bool = False
    # A tag or an exact name match declares boilerplate. Forms and partial matches only mark an element as suspect.
    declared: bool = False
    suspect: Element | None = None
    outer_suspect: Element | None = None
    in_link: bool = False
    first_line: int = 0
    end_line: int | None = None

    @property
    def lines(self) -> slice:
        return slice(self.first_line, self.end_line)


@dataclass(slots=True)
class Line:
    text: str
    tags: int
    link_chars: int
    element: Element
    is_furniture: bool

    @property
    def is_links(self) -> bool:
        return 2 * self.link_chars > len(self.text)

    @property
    def box(self) -> str:
        """The class of the enclosing block if it is a ``div``, otherwise an empty string."""
        return self.element.style if self.element.block == "div" else ""


@lru_cache(maxsize=4096)
def _find_boilerplate_keywords(names: str) -> tuple[frozenset[str], frozenset[str]]:
    """Return the boilerplate keywords found in ``names``, and the subset that match an entire name."""
    tokens = set()
    for name in names.split():
        for token in re.findall(
            "[a-z0-9]+", re.sub("(?<=[a-z])(?=[A-Z])", "-", name).lower()
        ):
            if token in QUALIFIER_WORDS:
                break
            tokens.add(token)
    return BOILERPLATE_KEYWORDS & tokens, BOILERPLATE_KEYWORDS & tokens & set(
        names.lower().split()
    )


class LineParser(HTMLParser):
    """Parses HTML into lines, implicitly closing unclosed elements much as a browser would."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self._open = [Element("")]
        self._open_tags: Counter[str] = Counter()
        self._texts: list[str] = []
        self._tags = self._link_chars = 0
        # Two consecutive <br> tags start a new paragraph.
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
            block = self._open[-1].block
            if block == "p" or (block == tag and tag in SIBLING_CLOSED_TAGS):
                self._close(block)
        self._tags += 1
        if tag == "br":
            if self._after_break:
                self._end_line()
            self._texts.append(" ")
            self._after_break = True
        elif tag not in VOID_TAGS:
            self._open.append(self._child(tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in BLOCK_TAGS:
            self._end_line()
        if self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unseen:
            self._texts.append(data)
            self._after_break = self._after_break and data.isspace()
            self._link_chars += len(data.strip()) if element.in_link else 0

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip ``<![...>`` like a comment, as browsers do. The base class raises on unknown section types."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()

    def _child(self, tag: str, attributes: dict[str, str | None]) -> Element:
        parent = self._open[-1]
        matches = exact_matches = {tag} & BOILERPLATE_TAGS - {"form"}
        hidden = False
        if attributes and tag not in ROOT_TAGS and tag != "main":
            names = {
                name: attributes.get(name) or "" for name in ("class", "id", "role")
            }
            if tag in HEADING_TAGS and names["id"] not in BOILERPLATE_KEYWORDS:
                # A heading's id is an anchor generated from its text, such as "related-work".
                del names["id"]
            attr_matches, exact_attr_matches = _find_boilerplate_keywords(
                " ".join(names.values())
            )
            matches = matches | attr_matches
            exact_matches = exact_matches | exact_attr_matches
            hidden = (
                "hidden" in attributes
                or HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
                is not None
            )
        if parent.article or self._open_tags["main"] or tag in PROSE_TAGS:
            # An article's own header contains its title, so it is not boilerplate.
            matches = matches - {"header"}
            exact_matches = exact_matches - {"header"}

        child = Element(
            tag,
            parent.block,
            parent.style,
            parent.container,
            parent.article,
            first_line=len(self.lines),
        )
        # Inline boilerplate has no line of its own to flag, so hide it. In <pre>, such names are syntax highlighting.
        is_inline_boilerplate = (
            bool(matches) and tag not in BLOCK_TAGS and parent.block != "pre"
        )
        child.unseen = (
            parent.unseen or hidden or is_inline_boilerplate or tag in NON_TEXT_TAGS
        )
        child.furniture = bool(matches) or (parent.furniture and tag != "main")
        # Some sites wrap the whole page in a form.
        child.in_form = tag == "form" or (
            parent.in_form and tag not in ("article", "main")
        )
        child.declared = bool(exact_matches) or (parent.declared and tag != "main")
        child.suspect, child.outer_suspect = (
            child if matches or tag == "form" else parent.suspect
        ), parent.suspect
        child.in_link = parent.in_link or (tag == "a" and "href" in attributes)
        if tag in BLOCK_TAGS:
            child.block, child.style = tag, attributes.get("class") or ""
            if parent.block in CONTAINER_TAGS:
                child.container = parent.holder or parent
        else:
            child.holder = parent.holder or parent
        if tag == "article":
            child.article = child
            if parent.article:
                # Per the HTML standard, a nested article is related content, such as a comment.
                child.furniture = child.declared = True
        return child

    def _close(self, tag: str) -> None:
        """Close the innermost ``tag`` and its descendants. An unmatched inline end tag never closes a block."""
        while (
            tag in BLOCK_TAGS
            or tag in NON_TEXT_TAGS
            or self._open[-1].tag not in BLOCK_TAGS
        ):
            element = self._open.pop()
            element.end_line = len(self.lines)
            self._open_tags[element.tag] -= 1
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            element = self._open[-1]
            self.lines.append(
                Line(
                    text,
                    self._tags,
                    self._link_chars,
                    element,
                    element.furniture or element.in_form,
                )
            )
            self._tags = 0
        self._texts, self._link_chars = [], 0


def unflag_content_wrappers(lines: list[Line]) -> None:
    """If every title is flagged as boilerplate, unflag the suspect elements that wrap the main text's title."""
    candidates = [line for line in lines if not line.element.declared]
    titles = [line for line in candidates if line.element.block == "h1"]
    if not titles or not all(title.is_furniture for title in titles):
        return
    char_counts: Counter[Element | None] = Counter()
    for line in candidates:
        char_counts[line.element.suspect if line.is_furniture else None] += max(
            len(line.text) - line.link_chars, 0
        )
    wrapper = max((title.element.suspect for title in titles), key=char_counts.get)
    wrappers = set()
    if char_counts[wrapper] < max(char_counts[None], MIN_CONTENT_CHARS):
        return
    while wrapper:
        wrappers.add(wrapper)
        wrapper = wrapper.outer_suspect
    for line in candidates:
        line.is_furniture = line.is_furniture and line.element.suspect not in wrappers


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted moving average of ``values``."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return (np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel))[
        radius:-radius
    ]


def mark_upper_cluster(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values above the threshold that minimises within-cluster variance (Otsu's method).

    If the two cluster means are too close, they are treated as one cluster and all values are marked.
    """
    if len(values) < 2:
        return np.ones(len(values), bool)
    ordered = np.sort(values)
    lower_sizes = np.arange(1, len(values))
    cum_deviations = np.cumsum(ordered - ordered.mean())[:-1]
    split = 1 + np.argmax(cum_deviations**2 / (lower_sizes * lower_sizes[::-1]))
    return (
        values
        >= ordered[
            (
                split
                if ordered[split:].mean() - ordered[:split].mean()
                >= MIN_CLUSTER_SEPARATION
                else 0
            )
        ]
    )


def count_dense_chars(lines: list[Line], sigma: float) -> np.ndarray:
    """Return the weighted character count of each line in the upper cluster, and 0 for the other lines."""
    chars = np.array(
        [
            0 if line.is_furniture else max(len(line.text) - line.link_chars, 0)
            for line in lines
        ],
        float,
    )
    in_article = np.array([line.element.article is not None for line in lines], bool)
    if chars[in_article].any():
        chars[~in_article] *= OUTSIDE_ARTICLE_WEIGHT
    elif (in_titled_section := _mark_titled_sections(lines, chars)).any():
        chars[~in_titled_section] *= AWAY_FROM_TITLE_WEIGHT
    if not chars.any():
        return chars
    # Ratios span orders of magnitude. Without the logarithm one long paragraph would be a cluster by itself.
    smoothed = gaussian_smooth(
        np.log1p(chars / np.maximum([line.tags for line in lines], 1)), sigma
    )
    return chars * (
        mark_upper_cluster(smoothed) | (smoothed == smoothed[chars > 0].max())
    )


def _mark_titled_sections(lines: list[Line], chars: np.ndarray) -> np.ndarray:
    """Return a line mask covering each ``h1``'s nearest container that has a paragraph after the heading."""
    mask = np.zeros(len(lines), bool)
    cum_paragraphs = np.cumsum(
        (chars > 0) & [line.element.block == "p" for line in lines] if lines else []
    )
    for index, line in enumerate(lines):
        ancestor = (
            line.element.container
            if line.element.block == "h1" and chars[index]
            else None
        )
        for _ in range(WRAPPER_DEPTH):
            if ancestor is None or ancestor.tag in ROOT_TAGS:
                break
            if cum_paragraphs[ancestor.lines][-1] > cum_paragraphs[index]:
                mask[ancestor.lines] = True
                break
            ancestor = ancestor.container
    return mask


def select_content_lines(lines: list[Line], sigma: float) -> list[Line]:
    """Return the content lines of the regions with the most dense text."""
    dense_chars = count_dense_chars(lines, sigma)
    regions: dict[Element | None, list[int]] = {}
    for index in np.flatnonzero(dense_chars).tolist():
        element = lines[index].element
        regions.setdefault(element.article or element.container, []).append(index)
    weights = {
        region: dense_chars[indices].sum() for region, indices in regions.items()
    }
    min_weight = REGION_SHARE * max(weights.values(), default=0)

    selected = np.zeros(len(lines), bool)
    expand_region = _make_region_expander(lines)
    for region, indices in regions.items():
        if weights[region] < min_weight:
            continue
        if region is None or region.tag in ROOT_TAGS:
            selected[_extend_to_adjacent_prose(lines, indices[0], indices[-1] + 1)] = (
                True
            )
        else:
            selected[expand_region(region).lines] = True

    # Bare divs among the paragraphs are bylines, buttons and the like, unless their class holds much of the text.
    div_class_weights: Counter[str] = Counter()
    for line, weight in zip(lines, (dense_chars * selected).tolist()):
        div_class_weights[line.box] += weight
    min_weight = REGION_SHARE * max(div_class_weights.values(), default=0)
    candidates = (
        line
        for line, is_selected in zip(lines, selected)
        if is_selected and _is_content_line(line)
    )
    return [
        line
        for line in candidates
        if not line.box or div_class_weights[line.box] >= min_weight
    ]


def _make_region_expander(lines: list[Line]) -> Callable[[Element], Element]:
    """Return a function that expands an untitled region to the full article containing it.

    A region expands to its container as long as that adds only the container's own prose and sibling
    sections with the same tag and class.
    """

    @cache
    def has_only_article_lines(parent: Element, tag: str, css_class: str) -> bool:
        return all(
            line.is_furniture or is_article_line(line, parent, tag, css_class)
            for line in lines[parent.lines]
        )

    def is_article_line(line: Line, parent: Element, tag: str, css_class: str) -> bool:
        section = line.element.container
        for _ in range(WRAPPER_DEPTH):
            if section is None or section is parent:
                return line.element.block in PROSE_TAGS and _is_content_line(line)
            if section.container is parent:
                return (section.tag, section.style) == (
                    tag,
                    css_class,
                ) and _is_content_line(line)
            section = section.container
        return False

    @cache
    def expand_region(region: Element, depth: int = WRAPPER_DEPTH) -> Element:
        parent = region.container
        has_title = any(line.element.block == "h1" for line in lines[region.lines])
        if (
            has_title
            or region.article
            or not depth
            or not parent
            or parent.tag in ROOT_TAGS
        ):
            return region
        return (
            expand_region(parent, depth - 1)
            if has_only_article_lines(parent, region.tag, region.style)
            else region
        )

    return expand_region


def _is_content_line(line: Line) -> bool:
    """Return False for boilerplate and link-heavy lines. A linked paragraph or heading still counts as content."""
    element = line.element
    is_paragraph = element.block in PROSE_TAGS and (
        element.block != "li" or element.article is not None
    )
    return not line.is_furniture and (is_paragraph or not line.is_links)


def _extend_to_adjacent_prose(lines: list[Line], start: int, end: int) -> slice:
    """Extend a line range over adjacent paragraphs and headings. Used when no container bounds the dense lines."""

    def is_prose(line: Line) -> bool:
        return (
            line.element.block in PROSE_TAGS
            and not line.is_furniture
            and not line.is_links
        )

    while start > 0 and is_prose(lines[start - 1]):
        start -= 1
    while end < len(lines) and is_prose(lines[end]):
        end += 1
    return slice(start, end)


def extract_page_text(html: str, sigma: float = 1.0) -> str:
    """Extract the main text of a single page."""
    parser = LineParser()
    parser.feed(html)
    parser.close()
    unflag_content_wrappers(parser.lines)
    return "\n\n".join(line.text for line in select_content_lines(parser.lines, sigma))


def extract_main_text(html: Column | str, sigma: float = 1.0) -> Column:
    """Extract each page's article text, without menus, adverts, forms, comments, scripts or markup.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are
    joined in page order by a blank line. ``sigma`` is the width of the smoothing kernel, in lines.

    Pages are parsed in full, however long or malformed. A null or empty page, or one without an article,
    yields an empty string. Rows are processed independently with no shuffle, so duplicate rows get identical
    results, empty input gives empty output and other columns may have any names. Tied regions are all kept.
    """
    if sigma <= 0:
        raise ValueError("sigma must be positive")

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page, sigma) for page in pages.to_pylist()], pa.string()
        )

    return map_column(sanitise_text(html), extract_batch, "string")
