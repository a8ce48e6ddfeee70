"""Extract the main text of web pages using the text-to-tag ratio of each line.

This follows Weninger, Hsu and Han, "CETR: Content Extraction via Tag Ratios" (2010). The ratios
are smoothed along the page and split into two clusters. Regions are scored by their dense lines
and markup signals, and the best one is extended over neighbouring dense regions. Regions are
selected whole, so an article keeps its headings and short paragraphs.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallylake.llm import arrays, tasks
from tallylake.llm.html_lines import HEADINGS, PROSE_BLOCKS, Block, Line, parse_lines

# Region score multipliers: one for dense text, and one applied for each markup signal that the
# region is the article.
_DENSE_WEIGHT = 4
_ARTICLE_WEIGHT = 8

# A region above this link density is treated as a link list, however dense its other lines are.
_MAX_LINK_DENSITY = 1 / 3

_BYLINE_CHARACTERS = 60
_REPLY_LINES = 6


def extract_main_text(
    pages: DataFrame, html_col: str = "html", sigma: float = 1.0
) -> DataFrame:
    """Add ``text``, each page's article text, and ``n_chars``, its length in code points.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader comments are
    removed. Character references are decoded, whitespace inside a block collapses to one space,
    and blocks are joined with newlines; ``<br>`` also ends a block.

    A null page, or one without an article, yields an empty string. Malformed markup is parsed on
    a best-effort basis, and nothing is truncated. Each input row yields one output row, including
    duplicates. Other columns are kept unless an output column has the same name. No shuffle is
    needed.

    Args:
        html_col: The column containing the HTML.
        sigma: The standard deviation of the Gaussian that smooths the ratios, in lines.
    """
    if sigma <= 0:
        raise ValueError("The smoothing needs a positive width")

    def extract_batch(markup: pa.Array) -> pa.StructArray:
        texts = [extract_page_text(page or "", sigma) for page in markup.to_pylist()]
        return arrays.to_struct_array(
            text=pa.array(texts), n_chars=pa.array(list(map(len, texts)))
        )

    return tasks.with_arrow_columns(
        pages, extract_batch, [html_col], "text string, n_chars long"
    )


def extract_page_text(html: str, sigma: float = 1.0) -> str:
    """Extract the article text from a single page."""
    page = _Page(*parse_lines(html))
    if not page.is_prose.any():
        return ""
    tag_counts = np.array([max(1, line.tags) for line in page.lines])
    density = gaussian_smooth(
        np.log1p(page.is_prose * page.own_characters / tag_counts), sigma
    )
    is_dense = density >= min(cluster_threshold(density), density[page.is_prose].max())
    is_article = page.article_lines(is_dense)
    return "\n".join(
        line.text for line, keep in zip(page.lines, is_article, strict=True) if keep
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted moving average of the values."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    weights = np.convolve(np.ones(len(values)), kernel)[radius:-radius]
    return np.convolve(values, kernel)[radius:-radius] / weights


def cluster_threshold(values: np.ndarray) -> float:
    """Return the boundary between two k-means clusters, with the lower centroid fixed at zero.

    Fixing the centroid avoids splitting a page that contains only article text.
    """
    threshold = values.mean() / 2
    while (next_threshold := values[values >= threshold].mean() / 2) > threshold:
        threshold = next_threshold
    return threshold


class _Page:
    """The lines of a page, with features derived from its markup."""

    def __init__(self, lines: list[Line], blocks: list[Block]):
        self.lines = lines
        self.own_characters = np.array(
            [line.own_characters for line in lines], np.int64
        )
        self._regions = _regions(blocks)
        self._is_title = self._lines_in({"h1"})
        self._children = defaultdict(list)
        for block in blocks:
            if block.end > block.first:
                self._children[block.parent].append(block)
        self._reply_boxes = self._replies(blocks)
        self._is_shown = ~self._furniture(blocks)
        self._lengths = np.array([len(line.text) for line in lines], np.int64)
        self.is_prose = self._is_shown & (2 * self.own_characters >= self._lengths)

    def article_lines(self, is_dense: np.ndarray) -> np.ndarray:
        """Return a mask of the article's lines, given a mask of the dense lines."""
        first_paragraphs = self._openings(is_dense)
        scores = Counter()
        for index in np.flatnonzero(self.is_prose):
            weight = self.own_characters[index] * (
                _DENSE_WEIGHT if is_dense[index] else 1
            )
            scores[self._region_of(first_paragraphs.get(index, index))] += weight
        titles = {
            self._region_of(index): title
            for title, index in reversed(first_paragraphs.items())
        }

        def score_region(region: Block) -> int:
            n_signals = (region in titles) + (region.tag in ("article", "main"))
            return scores[region] * _ARTICLE_WEIGHT**n_signals

        best = max(scores, key=score_region)
        if best not in titles and best.tag != "article":
            best = next(
                (region for region in titles if region.holds(best) and region.parent),
                best,
            )
        in_article = np.zeros(len(self.lines), bool)
        regions = {best}
        if best.parent:
            for region in (
                best,
                *(other for other in scores if _is_continuation(other, best)),
            ):
                in_article[region.first : region.end] = True
            for block in self._dense_neighbours(best, titles.get(best), is_dense):
                in_article[min(block.first, best.first) : max(block.end, best.end)] = (
                    True
                )
                regions |= self._dense_regions(block, is_dense)
        else:
            in_article |= [
                self._region_of(index) is best for index in range(len(self.lines))
            ]
        if best in titles:
            in_article[titles[best]] = True
        return in_article & self._running_text(regions, in_article, is_dense)

    def _dense_neighbours(
        self, block: Block, title: int | None, is_dense: np.ndarray
    ) -> Iterator[Block]:
        """Yield the dense sibling blocks on both sides of a region and of its wrapper elements.

        Expansion stops at an ``article`` or ``main`` element, which is self-contained. A title
        located between other text blocks applies only to the block that follows it.
        """
        prose_offsets = arrays.lengths_to_offsets(self.is_prose)
        first = block.first if title is None else min(title, block.first)
        end = block.end
        if (
            first < block.first
            and (self.is_prose & is_dense)[block.parent.first : first].any()
        ):
            return
        while block.parent and block.tag not in ("article", "main"):
            siblings = self._children[block.parent]
            index = siblings.index(block)
            preceding = siblings[:index][::-1] if title is None else []
            for sibling in self._dense_run(preceding, is_dense):
                yield sibling
                first = sibling.first
                if self._has_title(sibling):
                    title = first
                    break
            following = takewhile(
                lambda other: not self._has_title(other), siblings[index + 1 :]
            )
            for sibling in self._dense_run(following, is_dense):
                yield sibling
                end = sibling.end
            block = block.parent
            if (
                prose_offsets[block.first] < prose_offsets[first]
                or prose_offsets[end] < prose_offsets[block.end]
            ):
                return

    def _dense_run(
        self, blocks: Iterable[Block], is_dense: np.ndarray
    ) -> Iterator[Block]:
        """Yield dense blocks and titles until a sparse region, reader comment, footer or article.

        Other boilerplate, link lists and single lines in between don't end the run.
        """
        for block in blocks:
            if block.tag in ("article", "footer") or block in self._reply_boxes:
                return
            span = slice(block.first, block.end)
            non_link_chars = self.own_characters[span] * self._is_shown[span]
            total_chars = self._lengths[span] @ self._is_shown[span]
            has_few_links = (
                total_chars - non_link_chars.sum() <= _MAX_LINK_DENSITY * total_chars
            )
            is_mostly_dense = (
                2 * (non_link_chars @ is_dense[span]) > non_link_chars.sum()
            )
            if (
                has_few_links
                and is_mostly_dense
                and self._dense_regions(block, is_dense)
            ):
                yield block
            elif block.tag not in PROSE_BLOCKS and self.is_prose[span].sum() > 1:
                return
            elif self._has_title(block):
                yield block

    def _dense_regions(self, block: Block, is_dense: np.ndarray) -> set[Block]:
        """Return the regions of a block's dense lines, ignoring headings and isolated bare text."""
        span = slice(block.first, block.end)
        return {
            self._region_of(index)
            for index in block.first
            + np.flatnonzero(self.is_prose[span] & is_dense[span])
            if (tag := self.lines[index].block.tag) not in HEADINGS
            and (block.end - block.first > 1 or tag not in ("div", "td"))
        }

    def _has_title(self, block: Block) -> bool:
        span = slice(block.first, block.end)
        return (self._is_title[span] & self.is_prose[span]).any()

    def _openings(self, is_dense: np.ndarray) -> dict[int, int]:
        """Map each title's line index to that of the first paragraph after it."""
        is_paragraph = self._lines_in({"p"}) | is_dense & ~self._lines_in(HEADINGS)
        titles = np.flatnonzero(self.is_prose & self._is_title)
        paragraphs = np.flatnonzero(self.is_prose & is_paragraph)
        positions = zip(titles, np.searchsorted(paragraphs, titles), strict=True)
        return {
            title: paragraphs[index]
            for title, index in positions
            if index < len(paragraphs)
        }

    def _running_text(
        self, regions: set[Block], in_article: np.ndarray, is_dense: np.ndarray
    ) -> np.ndarray:
        """Return a mask of body text lines.

        Excludes link lists and, if the article has paragraphs, blocks of bare text.
        """
        is_body = self._lines_in(PROSE_BLOCKS) | [
            line.block in regions for line in self.lines
        ]
        if not (in_article & self.is_prose & is_body & ~self._lines_in(HEADINGS)).any():
            is_body[:] = True
        is_dense_paragraph = (
            self._lines_in({"p"}) & (self.own_characters > 0) & is_dense
        )
        return self.is_prose & is_body | self._is_shown & (
            is_dense_paragraph | self._is_title
        )

    def _region_of(self, line_index: int) -> Block:
        block = self.lines[line_index].block
        is_paragraph = block.tag == "div" and block.end - block.first == 1
        return self._regions[block.parent if is_paragraph else block]

    def _lines_in(self, tags: set[str] | frozenset[str]) -> np.ndarray:
        return np.array([line.block.tag in tags for line in self.lines], bool)

    def _furniture(self, blocks: list[Block]) -> np.ndarray:
        """Return a mask of the lines that the markup identifies as boilerplate.

        Boilerplate markers are ignored on a block that wraps either the ``main`` element or a title
        and most of the paragraph text. Headings in an article's own header are also exempt.
        """
        prose_offsets = arrays.lengths_to_offsets(
            self.own_characters * self._lines_in({"p"})
        )
        title_offsets = arrays.lengths_to_offsets(self._is_title)
        is_heading = self._lines_in(HEADINGS)
        main = next(
            (
                block
                for block in blocks
                if block.tag == "main" and block.end > block.first
            ),
            None,
        )
        is_boilerplate = np.zeros(len(self.lines), bool)
        boilerplate_end = 0
        for block in blocks:
            if (
                not (block.is_furniture or block in self._reply_boxes)
                or block.end <= boilerplate_end
            ):
                continue
            span = slice(block.first, block.end)
            has_title = title_offsets[block.end] > title_offsets[block.first]
            has_most_prose = (
                2 * (prose_offsets[block.end] - prose_offsets[block.first])
                > prose_offsets[-1]
            )
            is_header = block.tag == "header"
            if not is_header and (
                has_title and has_most_prose or main and block.holds(main)
            ):
                continue
            if (has_title or is_header) and self._regions[block.parent].tag in (
                "article",
                "main",
            ):
                is_boilerplate[span] = ~is_heading[span]
            else:
                is_boilerplate[span] = True
            boilerplate_end = block.end
        return is_boilerplate

    def _replies(self, blocks: list[Block]) -> set[Block]:
        """Find unlabelled reader comments: siblings with the same tag and class, all with bylines."""
        siblings = defaultdict(list)
        for block in blocks:
            if block.tag in ("div", "article") and block.end > block.first:
                siblings[block.parent, block.tag, block.classes].append(block)
        groups = (group for group in siblings.values() if len(group) > 1)
        return {
            block
            for group in groups
            if all(map(self._has_byline, group))
            for block in group
        }

    def _has_byline(self, block: Block) -> bool:
        line = self.lines[block.first]
        is_label = (
            line.block.tag not in PROSE_BLOCKS and len(line.text) <= _BYLINE_CHARACTERS
        )
        return (
            is_label
            and line.text[-1] not in ".!?"
            and 1 < block.end - block.first <= _REPLY_LINES
        )


def _regions(blocks: list[Block]) -> dict[Block, Block]:
    """Map each block to its enclosing ``article``, or else to the nearest layout block.

    A table cell counts as a layout block if it contains multiple lines.
    """
    regions = {}
    for block in blocks:
        outer = regions.get(block.parent)
        is_layout_cell = block.tag == "td" and block.end - block.first > 1
        is_prose = block.tag in PROSE_BLOCKS and not is_layout_cell
        regions[block] = (
            outer if outer and (is_prose or outer.tag == "article") else block
        )
    return regions


def _is_continuation(region: Block, best: Block) -> bool:
    """Return whether a region is another section of the same article as ``best``."""
    is_match = (region.tag, region.classes, region.parent) == (
        best.tag,
        best.classes,
        best.parent,
    )
    return (
        is_match
        and best.tag != "article"
        and (best.tag == "section" or bool(best.classes))
    )
