"""Score the containers of a single page and extract the article text from the best one."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, takewhile

import xxhash

from kerbflow.llm.page_boxes import (
    COMMENTS,
    CONTAINER_TAGS,
    HEADER,
    HEADING_TAGS,
    Block,
    Box,
    Page,
)

_SHORT_BLOCK_LENGTH = 25
_CHILD_WEIGHT = 0.5
_ARTICLE_BONUS, _HINT_BONUS = 4.0, 1.5
# Multipliers for containers holding the lead paragraph, with and without a headline that matches the page title.
_HEADLINE_BONUS, _UNCONFIRMED_BONUS = 4.0, 1.8
_BLOCKS_TO_LEAD = 3
# Share of the page's prose above which a box marked as boilerplate is treated as an article wrapper.
# The lenient threshold is a fallback for when almost no prose remains.
_WRAPPER_SHARE = 0.9
_LENIENT_WRAPPER_SHARE = 0.3
_LEAST_PROSE = 150
_LINK_LIST_TAGS = frozenset("div section ul ol".split())
_MAX_LINK_DENSITY = 0.75


@dataclass
class _ContentStats:
    """Content statistics for a box, excluding nested boilerplate."""

    chars: int = 0
    linked: int = 0
    prose: int = 0
    weight: float = 0.0
    has_headline: bool = False
    has_article: bool = False
    has_hint: bool = False
    is_boilerplate: bool = False

    @classmethod
    def named_by(cls, box: Box) -> _ContentStats:
        has_hint = box.traits.hints_content and not box.traits.mark
        return cls(
            has_article=box.traits.is_article or box.tag == "main", has_hint=has_hint
        )

    def add_block(self, block: Block, title: str) -> None:
        non_link_chars = len(block.text) - block.linked
        self.chars += len(block.text)
        self.linked += block.linked
        self.prose += non_link_chars * (block.box.tag not in HEADING_TAGS)
        self.weight += (
            non_link_chars * non_link_chars / max(len(block.text), _SHORT_BLOCK_LENGTH)
        )
        self.has_headline |= block.box.tag == "h1" or _is_title_heading(block, title)

    def add_child(self, child: _ContentStats, weight_factor: float) -> None:
        self.chars += child.chars
        self.linked += child.linked
        self.prose += child.prose
        self.weight += child.weight * weight_factor
        self.has_headline |= child.has_headline
        self.has_article |= child.has_article
        self.has_hint |= child.has_hint


class ScoredPage:
    """A page's containers, scored by their non-link text. Text in a nested container gets half the weight.

    Boxes whose paths are in ``template_paths`` are known to repeat across the site and score zero.
    """

    def __init__(self, page: Page, template_paths: Collection[int] = ()) -> None:
        self._page, self._furniture = page, template_paths
        self._content = self._measure(_WRAPPER_SHARE)
        if (
            self._content[page.boxes[0]].prose < _LEAST_PROSE
            and not self._content[page.boxes[0]].has_headline
        ):
            self._content = self._measure(_LENIENT_WRAPPER_SHARE)
        self._live = self._boxes_below(page.boxes[:1])
        self._containers = [box for box in self._live if box.tag in CONTAINER_TAGS]
        self._headline, self._lead, self._is_confirmed = self._find_headline()

    def ballot(self) -> Iterator[tuple[int, bool, int | None, int]]:
        """Return a ``(path, is_best, text_hash, page_hash)`` vote for each path.

        ``is_best`` flags the path of the top-scoring container. ``text_hash`` is None for boxes that are not
        template candidates, such as headings and plain paragraphs.
        """
        blocks = self._page.blocks
        block_hashes = (
            (
                xxhash.xxh32_intdigest(block.text.encode())
                if block.box in self._live
                else 0
            )
            for block in blocks
        )
        prefix_sums = [0, *accumulate(block_hashes)]
        best_container = max(self._containers, key=self._score)
        hash_by_path: dict[int, int | None] = {}
        for box in self._live:
            stats = self._content[box]
            is_main_content = (
                box is best_container and box.first <= self._lead < box.end
            )
            if (
                stats.has_headline
                or stats.has_article
                or is_main_content
                or not box.parent
            ):
                hash_by_path.setdefault(box.path, None)
            elif box.tag in ("div", "section") or (
                box.traits.step != box.tag and box.tag not in HEADING_TAGS
            ):
                hash_by_path[box.path] = (
                    hash_by_path.get(box.path) or 0
                ) + prefix_sums[box.end] - prefix_sums[box.first] or None
        hash_by_path.setdefault(best_container.path, None)
        return (
            (
                path,
                path == best_container.path and self._score(best_container) > 0,
                text_hash,
                prefix_sums[-1],
            )
            for path, text_hash in hash_by_path.items()
        )

    def container_paths(self) -> set[int]:
        return {box.path for box in self._containers}

    def article(self, preferred_paths: Sequence[int] = ()) -> tuple[str, str]:
        """Return the main text and the path of its container.

        Uses the first of ``preferred_paths`` found on the page, falling back to the top-scoring container.
        """
        available_paths = self.container_paths()
        selected_path = next(
            (path for path in preferred_paths if path in available_paths), None
        )
        container = max(
            (box for box in self._containers if selected_path in (None, box.path)),
            key=self._score,
        )
        container = next(
            (
                box
                for box in _iter_self_and_ancestors(container)
                if box.tag == "article"
            ),
            container,
        )
        # Some templates split an article across several containers of the same class, with adverts in between.
        may_be_split = (
            container.tag != "article"
            and container.traits.hints_content
            and "*" not in container.traits.step
        )
        parts = (
            [box for box in self._containers if box.path == container.path]
            if may_be_split
            else [container]
        )

        blocks = self._blocks_in(self._boxes_below(parts, self._furniture))
        prose_chars = sum(
            len(block.text) for block in blocks if block.box.tag not in HEADING_TAGS
        )
        if (
            prose_chars
            <= container.traits.is_article * self._content[container].prose / 2
        ):
            blocks = self._blocks_in(self._boxes_below(parts))
        if blocks and 0 <= self._headline < parts[0].first <= self._lead:
            headline = self._page.blocks[self._headline]
            if self._is_confirmed or headline.box.parent is container.parent:
                blocks.insert(0, headline)
        path_segments = [box.traits.step for box in _iter_self_and_ancestors(container)]
        return "\n".join(block.text for block in blocks), " > ".join(
            reversed(path_segments)
        )

    def _measure(self, wrapper_threshold: float) -> dict[Box, _ContentStats]:
        stats_by_box = {box: _ContentStats.named_by(box) for box in self._page.boxes}
        for block in self._page.blocks:
            stats_by_box[block.box].add_block(block, self._page.title)
        total_prose = max(1, sum(stats.prose for stats in stats_by_box.values()))
        for box in reversed(self._page.boxes[1:]):
            stats = stats_by_box[box]
            stats.is_boilerplate = _is_boilerplate(
                box, stats, stats.prose / total_prose, wrapper_threshold
            )
            if not stats.is_boilerplate:
                weight_factor = (
                    0
                    if box.path in self._furniture
                    else _CHILD_WEIGHT if box.tag in CONTAINER_TAGS else 1
                )
                stats_by_box[box.parent].add_child(stats, weight_factor)
        return stats_by_box

    def _score(self, box: Box) -> float:
        stats = self._content[box]
        bonus = (
            _ARTICLE_BONUS
            if box.traits.is_article
            else _HINT_BONUS if box.traits.hints_content else 1
        )
        if box.first <= self._lead < box.end:
            bonus *= _HEADLINE_BONUS if self._is_confirmed else _UNCONFIRMED_BONUS
        return 0 if box.path in self._furniture else stats.weight * bonus

    def _boxes_below(
        self, roots: Sequence[Box], excluded_paths: Collection[int] = ()
    ) -> dict[Box, None]:
        """Return ``roots`` and their descendants, pruning boilerplate subtrees and ``excluded_paths``."""
        reachable = dict.fromkeys(roots)
        for box in self._page.boxes:
            if (
                box.parent in reachable
                and not self._content[box].is_boilerplate
                and box.path not in excluded_paths
            ):
                reachable[box] = None
        return reachable

    def _blocks_in(self, boxes: Collection[Box]) -> list[Block]:
        """Return the blocks in ``boxes``, plus any headings inside the article's own headers."""
        header_boxes = set()
        for box in self._page.boxes:
            if box.parent in header_boxes or (
                box.traits.mark == HEADER and box.parent in boxes and box.parent.parent
            ):
                header_boxes.add(box)
        return [
            block
            for block in self._page.blocks
            if block.box in boxes
            or (block.box.tag in HEADING_TAGS and block.box in header_boxes)
        ]

    def _find_headline(self) -> tuple[int, int, bool]:
        """Return the block indices of the headline and lead paragraph, and whether the headline matches the title.

        Candidates must be closely followed by prose, which rules out a site name above a menu. The longest
        candidate that matches the page title is preferred, then the first h1. Both indices are -1 if none is found.
        """
        blocks = self._page.blocks
        title = self._page.title
        candidates = []
        for index, (text, box, _) in enumerate(blocks):
            if box.tag not in HEADING_TAGS:
                continue
            matches_title = _is_title_heading(blocks[index], title)
            following = enumerate(
                blocks[index + 1 : index + 1 + _BLOCKS_TO_LEAD], start=index + 1
            )
            following = takewhile(lambda entry: entry[1].box.tag != "h1", following)
            lead_index = next(
                (
                    i
                    for i, block in following
                    if block.box in self._live and _is_prose(block)
                ),
                None,
            )
            if lead_index and (matches_title or box.tag == "h1"):
                candidates.append(
                    (-len(text) * matches_title, index, lead_index, matches_title)
                )
        return min(candidates)[1:] if candidates else (-1, -1, False)


def _is_title_heading(block: Block, title: str) -> bool:
    """Return whether the block is a heading whose text makes up more than a third of the page title."""
    return (
        block.box.tag in HEADING_TAGS
        and 3 * len(block.text) > len(title)
        and block.text in title
    )


def _is_prose(block: Block) -> bool:
    """Return whether the block looks like a paragraph rather than a heading, link or byline."""
    non_link_chars = len(block.text) - block.linked
    return block.box.tag not in HEADING_TAGS and non_link_chars >= (
        1 if block.box.traits.step == "p" else 3 * _SHORT_BLOCK_LENGTH
    )


def _iter_self_and_ancestors(box: Box | None) -> Iterator[Box]:
    while box:
        yield box
        box = box.parent


def _is_boilerplate(
    box: Box, stats: _ContentStats, prose_share: float, wrapper_threshold: float
) -> bool:
    """Classify link lists and marked boxes as boilerplate, unless they wrap the article (e.g. a page-wide form)."""
    if not box.traits.mark:
        is_link_list = (
            box.tag in _LINK_LIST_TAGS
            and stats.linked > _MAX_LINK_DENSITY * stats.chars
        )
        return is_link_list and not (stats.has_headline or stats.has_article)
    if stats.has_headline and stats.has_article:
        return False
    if box.traits.mark == HEADER:
        return True
    if (stats.has_headline and prose_share > 0.2) or (
        box.traits.is_article and prose_share > wrapper_threshold
    ):
        return False
    if box.traits.mark == COMMENTS or box.end - box.first < 2:
        return True
    if stats.has_article or stats.has_hint:
        return prose_share <= wrapper_threshold
    return prose_share <= _WRAPPER_SHARE or not (
        box.tag == "form" or box.traits.hints_content
    )
