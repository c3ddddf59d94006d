"""Wrapper induction: infer the template tree shared by a site's pages and separate boilerplate from varying content.

Trees are aligned by simple tree matching, from Yang, "Identifying Syntactic Differences Between Two Programs" (1991).
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

from wattledger.llm.dom import TEXT, Node

# Body text tags. Siblings with one of these tags and the same label share a single slot.
PROSE_TAGS = frozenset(
    [TEXT, *"blockquote dd dl dt figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()]
)
# Above this count, siblings are treated as a list of similar items rather than a layout, and are grouped by label.
MAX_LAYOUT_WIDTH = 24
# Minimum fraction of pages a text must appear on to count as boilerplate.
CONSTANT_SHARE = 0.8
# Minimum fraction of an element's varying text a child must contain to be selected as the article container.
DOMINANT_SHARE = 0.6
# A child with the title and this many blocks has a lower threshold, since unmarked comments can outweigh the article.
STORY_SHARE, STORY_BLOCKS = 0.25, 3
MENU_LINK_SHARE = 0.8
# Minimum number of distinct articles that must share a text for it to count as in-article boilerplate. The threshold
# is higher for ordinary paragraphs, because a few articles can share one by chance.
MIN_WITNESSES, MIN_PROSE_WITNESSES = 2, 5


@dataclass(slots=True, eq=False)
class Slot:
    """A template tree node, with the number of pages that match it and its subtree's varying text across them."""

    label: tuple[str, str]
    children: list["Slot"] = field(default_factory=list)
    pages: int = 0
    varying_chars: float = 0.0


def tree_match_score(slot: Slot, node: Node) -> int:
    """Return the maximum number of nodes that can be matched to slots by label, preserving ancestry and order."""
    if slot.label != (node.tag, node.name):
        return 0
    return 1 + (
        _build_match_table(slot.children, _group_children(node))[-1][-1]
        if node.children
        else 0
    )


class Wrapper:
    """The template shared by a site's pages. Given a single page, all of its text is treated as varying."""

    def __init__(self, pages: Sequence[Node]) -> None:
        self._slots: dict[Node, Slot] = {}
        self._varying_chars: dict[Node, float] = {}
        root = Slot(("body", ""))
        for page in pages:
            self._align(root, page)

        distinct_pages = {frozenset(self._texts(page)): page for page in pages}
        page_counts = Counter(text for texts in distinct_pages for text in texts)
        for page in pages:
            self._measure(
                page,
                page_counts,
                constant_from=max(2, CONSTANT_SHARE * len(distinct_pages)),
            )

        # Count only the first copy of each article, or duplicates would make its text look like boilerplate.
        self._articles_with: Counter[tuple[Slot, str]] = Counter()
        self._witnesses = 0
        for page in distinct_pages.values():
            texts = set(self._texts(self._content_root(page)))
            if (
                sum(
                    len(text[1]) * (-1 if text in self._articles_with else 1)
                    for text in texts
                )
                > 0
            ):
                self._articles_with.update(texts)
                self._witnesses += 1

    def extract(self, page: Node) -> list[str]:
        """Return the main content of one of the input pages as ordered text blocks, excluding boilerplate."""
        return list(
            self._blocks(self._content_root(page), is_prose=True, in_article=False)
        )

    def _align(self, slot: Slot, node: Node) -> None:
        """Map each descendant of ``node`` to a slot under ``slot``, inserting new slots for unmatched nodes."""
        self._slots[node] = slot
        groups = _group_children(node)
        if [child.label for child in slot.children] != [
            (group[0].tag, group[0].name) for group in groups
        ]:
            slot.children, assigned_slots = _align_slots(slot.children, groups)
        else:
            assigned_slots = slot.children
        for child_slot, group in zip(assigned_slots, groups):
            child_slot.pages += 1
            for child in group:
                self._align(child_slot, child)

    def _texts(self, node: Node) -> Iterator[tuple[Slot, str]]:
        if node.tag == TEXT:
            yield self._slots[node], node.text
        for child in node.children:
            yield from self._texts(child)

    def _measure(self, node: Node, page_counts: Counter, constant_from: float) -> float:
        """Add a node's varying character count to its slot and return the count.

        Repeated text is down-weighted, and links and boilerplate are excluded.
        """
        slot = self._slots[node]
        chars = sum(
            self._measure(child, page_counts, constant_from) for child in node.children
        )
        if (
            node.tag == TEXT
            and (page_count := page_counts[slot, node.text]) < constant_from
        ):
            chars = (node.chars - node.link_chars) / page_count
        slot.varying_chars += chars
        self._varying_chars[node] = chars
        return chars

    def _weight(self, node: Node) -> float:
        """Return the slot's mean varying character count plus the node's own, to account for atypical pages."""
        slot = self._slots[node]
        return slot.varying_chars / slot.pages + self._varying_chars[node]

    def _content_root(self, node: Node) -> Node:
        """Find the element containing the whole article by descending through the slots that vary most across pages."""
        while (
            node.tag != "article"
            and node.children
            and (child := self._holder_of_article(node))
        ):
            node = child
        return node

    def _holder_of_article(self, node: Node) -> Node | None:
        """Return the child that contains the whole article, or None if no single child does."""
        landmark_children = [
            child for child in node.children if child.landmarks - {"h1"}
        ]
        weights = {
            child: self._weight(child) for child in landmark_children or node.children
        }
        total, best = sum(weights.values()), max(weights, key=weights.get)
        if landmark_children:
            return best if weights[best] >= DOMINANT_SHARE * total else None

        article_candidates = [
            child for child in node.children if self._is_story(child, node)
        ]
        if len(article_candidates) == 1:
            best = article_candidates[0]
        elif not total or weights[best] < DOMINANT_SHARE * total:
            return None
        siblings = (
            child for child, weight in weights.items() if weight and child is not best
        )
        return (
            None
            if best.tag in PROSE_TAGS
            or any(_is_article_continuation(best, sibling) for sibling in siblings)
            else best
        )

    def _is_story(self, node: Node, parent: Node) -> bool:
        """Return whether an element contains a title and an article body, rather than just a lead or byline."""
        has_enough_text = (
            self._varying_chars[node] > STORY_SHARE * self._varying_chars[parent]
        )
        return (
            has_enough_text
            and "h1" in node.landmarks
            and sum(1 for _ in self._texts(node)) >= STORY_BLOCKS
        )

    def _blocks(self, node: Node, is_prose: bool, in_article: bool) -> Iterator[str]:
        in_article |= node.tag == "article"
        constant_from = max(
            MIN_PROSE_WITNESSES if is_prose else MIN_WITNESSES,
            CONSTANT_SHARE * self._witnesses,
        )
        for child in node.children:
            if child.tag == TEXT:
                if self._articles_with[self._slots[child], child.text] < constant_from:
                    yield child.text
            elif (
                in_article
                or child.tag in ("p", "h1")
                or child.link_chars < MENU_LINK_SHARE * child.chars
            ):
                yield from self._blocks(
                    child,
                    is_prose and child.tag in PROSE_TAGS and not child.name,
                    in_article,
                )


def _is_article_continuation(body: Node, sibling: Node) -> bool:
    """Return whether a sibling with varying text is part of the same article: its title, prose or another section."""
    is_section = (sibling.tag, sibling.name) == (body.tag, body.name) and (
        bool(body.name) or body.tag == "section"
    )
    return "h1" in sibling.landmarks or sibling.tag in PROSE_TAGS or is_section


def _group_children(node: Node) -> list[list[Node]]:
    """Group the children of a node that share a slot, in order of first appearance."""
    groups: dict[object, list[Node]] = {}
    is_list = len(node.children) > MAX_LAYOUT_WIDTH
    for child in node.children:
        groups.setdefault(
            (child.tag, child.name) if is_list or child.tag in PROSE_TAGS else child, []
        ).append(child)
    return list(groups.values())


def _build_match_table(
    slots: Sequence[Slot], groups: Sequence[list[Node]]
) -> list[list[int]]:
    """Build the dynamic programming table: entry (i, j) is the best match score for the first i slots and j groups."""
    table = [[0] * (len(groups) + 1)]
    for slot in slots:
        prev_row, row = table[-1], [0]
        for column, group in enumerate(groups):
            row.append(
                max(
                    row[-1],
                    prev_row[column + 1],
                    prev_row[column] + tree_match_score(slot, group[0]),
                )
            )
        table.append(row)
    return table


def _align_slots(
    slots: Sequence[Slot], groups: Sequence[list[Node]]
) -> tuple[list[Slot], list[Slot]]:
    """Align node groups to slots by backtracking through the match table.

    Returns the merged slots, including new ones for unmatched groups, and the slot assigned to each group.
    """
    table = _build_match_table(slots, groups)
    merged_slots, assigned_slots = [], []
    row, column = len(slots), len(groups)
    while row or column:
        if row and table[row][column] == table[row - 1][column]:
            row -= 1
            merged_slots.append(slots[row])
            continue
        column -= 1
        if table[row][column] == table[row][column + 1]:
            merged_slots.append(Slot((groups[column][0].tag, groups[column][0].name)))
        else:
            row -= 1
            merged_slots.append(slots[row])
        assigned_slots.append(merged_slots[-1])
    return merged_slots[::-1], assigned_slots[::-1]
