"""Select the slots of a wrapper (induced page template) that hold the article, using per-host statistics."""

import re
from collections.abc import Iterator
from typing import NamedTuple

from stowhouse.llm.markup import (
    CONTAINER_TAGS,
    CONTENT,
    FURNITURE,
    HEADING_TAGS,
    SUSPECT,
)
from stowhouse.llm.wrappers import GROUP, MIN_SUPPORT, Node, checksum

# A container or list is treated as navigation if its share of link text exceeds this threshold.
MAX_LINK_DENSITY = 0.6
# Score multipliers for a container that is marked up as content, follows the headline, or is inside a record.
CONTENT_WEIGHT = 4
HEADLINE_WEIGHT = 4
RECORD_WEIGHT = 0.1
# Maximum average length of the first field (a name or date) of a user comment.
MAX_BYLINE_CHARS = 60

# Matches the names of boilerplate sections that contain their own article elements.
_COMMENTS_OR_RELATED_PATTERN = re.compile(
    "comment|disqus|recommended|related|repl", re.IGNORECASE
)


class _Slot(NamedTuple):
    """A leaf node of the wrapper and its ancestors, starting from the root."""

    node: Node
    path: tuple[Node, ...]

    @property
    def box_path(self) -> tuple[Node, ...]:
        """The path to the innermost container. Paragraphs, headings and lists belong to their enclosing container."""
        return self.path[
            : max(i for i, node in enumerate(self.path) if node.tag in CONTAINER_TAGS)
            + 1
        ]

    def within(self, node: Node) -> bool:
        return any(ancestor is node for ancestor in self.path)

    def box_beside(self, path: tuple[Node, ...]) -> Node | None:
        """Return the slot's outermost enclosing container that is not on ``path``, if any."""
        return next(
            (
                ancestor
                for ancestor in self.path
                if ancestor.tag in CONTAINER_TAGS
                and not any(ancestor is node for node in path)
            ),
            None,
        )


def select_article_blocks(wrapper: Node, blocks: list[str]) -> list[int]:
    """Return the sorted indices of the article's blocks, given the host's wrapper aligned with the page's.

    The body is the container whose slots have the most non-link text that varies across pages. The article is
    the region around the body plus the preceding headline, excluding boilerplate, navigation, records after the
    last paragraph (user comments), and constant template text.
    """
    slots = [slot for slot in _iter_content_slots(wrapper, ()) if slot.node.blocks]
    if not slots:
        return []
    body_path = _find_body_path(slots)
    region = _find_article_region(body_path)
    body_indices = [
        i for i, slot in enumerate(slots) if slot.box_path[-1] is body_path[-1]
    ]
    trailing_containers = {
        id(container): container
        for slot in slots[body_indices[-1] + 1 :]
        if (container := slot.box_beside(body_path))
    }
    comment_section_ids = {
        container_id
        for container_id, container in trailing_containers.items()
        if _is_comment_section(container, blocks)
    }
    article_slots = [
        slot
        for slot in slots
        if slot.within(region)
        and id(slot.box_beside(body_path)) not in comment_section_ids
    ]
    # If the body itself is mostly constant, the host's pages are duplicates of a single article.
    pages_are_duplicates = 2 * sum(
        _count_variable_chars(slots[i].node) for i in body_indices
    ) < sum(slots[i].node.evidence.chars for i in body_indices)

    block_indices = []
    for slot in article_slots:
        constants = (
            frozenset()
            if pages_are_duplicates or slot.path[-1].tag == "h1"
            else _get_template_texts(slot, body_path)
        )
        block_indices += (
            i
            for i in slot.node.blocks
            if not constants or checksum(blocks[i]) not in constants
        )
    if block_indices and not any(slot.path[-1].tag == "h1" for slot in article_slots):
        block_indices += [
            i
            for slot in slots
            if _is_headline(slot)
            for i in slot.node.blocks
            if i < min(block_indices)
        ][-1:]
    return sorted(block_indices)


def _iter_content_slots(node: Node, path: tuple[Node, ...]) -> Iterator[_Slot]:
    """Yield the slots under a node, skipping boilerplate and navigation subtrees."""
    path = (*path, node)
    for child in node.children:
        if not child.children:
            yield _Slot(child, path)
        elif not _is_boilerplate(child, path):
            yield from _iter_content_slots(child, path)


def _is_boilerplate(node: Node, path: tuple[Node, ...]) -> bool:
    tag, name, role = node.label
    if role == FURNITURE:
        return True
    is_header = "header" in (tag, name.lower().rpartition("-")[2]) and role != CONTENT
    if (
        role == SUSPECT
        or is_header
        and not any(ancestor.label[2] == CONTENT for ancestor in path)
    ):
        # Some sites wrap the whole page in a form, or name the article's container after the adjacent sidebar.
        is_article_list = any(
            descendant.tag == "article"
            and (descendant.repeated or descendant.label[2] == SUSPECT)
            for descendant in node.walk()
        )
        content_tags = (
            ("h1", "main")
            if is_article_list or _COMMENTS_OR_RELATED_PATTERN.search(name)
            else ("article", "h1", "main")
        )
        wraps_content = any(
            descendant.tag in content_tags
            or tag == "form"
            and descendant.label[2] == CONTENT
            for descendant in node.walk()
        )
        return not (
            wraps_content
            and (
                2 * _count_prose_chars(node) > _count_prose_chars(path[0])
                or is_header
                and _has_only_headings(node)
            )
        )
    if tag in ("div", "ol", "section", "table", "ul"):
        subtree = list(node.walk())
        is_link_heavy = sum(
            n.evidence.link_chars for n in subtree
        ) > MAX_LINK_DENSITY * sum(n.evidence.chars for n in subtree)
        return is_link_heavy and not any(
            n.tag in ("article", "h1", "main") for n in subtree
        )
    return False


def _has_only_headings(node: Node) -> bool:
    return (
        all(child.tag in HEADING_TAGS for child in node.children)
        and len(next(_iter_leaves(node)).evidence.witnesses) > 1
    )


def _iter_leaves(node: Node) -> Iterator[Node]:
    return (descendant for descendant in node.walk() if not descendant.children)


def _get_constants(node: Node) -> frozenset[int]:
    return (
        node.evidence.constants
        if len(node.evidence.witnesses) >= MIN_SUPPORT
        else frozenset()
    )


def _get_template_texts(slot: _Slot, body_path: tuple[Node, ...]) -> frozenset[int]:
    """Return a slot's template text checksums. A rare body slot's own are ignored: they may stem from duplicate pages."""
    container = slot.box_path[-1]
    is_rare = (
        container is body_path[-1]
        and 2 * slot.node.evidence.pages <= container.evidence.pages
    )
    return (
        _get_constants(container)
        if is_rare
        else _get_constants(container) | _get_constants(slot.node)
    )


def _count_variable_chars(slot: Node) -> int:
    return slot.evidence.chars - slot.evidence.pages * sum(
        constant >> 32 for constant in _get_constants(slot)
    )


def _count_prose_chars(node: Node) -> int:
    """Count the characters under a node across all pages, excluding template text and links."""
    return sum(
        max(_count_variable_chars(slot) - slot.evidence.link_chars, 0)
        for slot in _iter_leaves(node)
    )


def _is_headline(slot: _Slot) -> bool:
    """Return whether a slot is an ``h1`` that, unlike the site name, is not constant across pages."""
    evidence = slot.node.evidence
    return slot.path[-1].tag == "h1" and not (
        evidence.constants and len(evidence.witnesses) > 1
    )


def _is_record(node: Node) -> bool:
    """Return whether a node is a repeated multi-field container that, unlike an article section, has no heading."""
    if not (node.repeated and node.tag in ("article", "div", "li")):
        return False
    return sum(1 for _ in _iter_leaves(node)) > 1 and not any(
        descendant.tag in ("h1", "h2", "h3") for descendant in node.walk()
    )


def _is_comment_section(container: Node, blocks: list[str]) -> bool:
    """Return whether most of a container's text on this page is in records that start with a short field."""
    comment_indices = set()
    for record in filter(_is_record, container.walk()):
        fields = [slot.blocks for slot in _iter_leaves(record) if slot.blocks]
        if fields and sum(len(blocks[i]) for i in fields[0]) <= MAX_BYLINE_CHARS * len(
            fields[0]
        ):
            comment_indices.update(*fields)
    return (
        sum(
            len(blocks[i]) * (1 if i in comment_indices else -1)
            for slot in _iter_leaves(container)
            for i in slot.blocks
        )
        > 0
    )


def _find_body_path(slots: list[_Slot]) -> tuple[Node, ...]:
    """Return the path to the container with the highest weighted amount of prose per page."""
    base_scores = {}
    paths = {}
    post_headline_ids = set()
    after_headline = False
    for slot in slots:
        path = slot.box_path
        container_id, evidence = id(path[-1]), slot.node.evidence
        paths[container_id] = path
        # Template text and links get a small weight so that a page with nothing else still has a body.
        base_scores[container_id] = (
            base_scores.get(container_id, 0)
            + (_count_prose_chars(slot.node) + evidence.chars / 100) / evidence.pages
        )
        if after_headline:
            post_headline_ids.add(container_id)
        after_headline = _is_headline(slot)

    def score_container(container_id: int) -> float:
        in_content = any(node.label[2] == CONTENT for node in paths[container_id])
        in_record = any(map(_is_record, paths[container_id]))
        return (
            base_scores[container_id]
            * CONTENT_WEIGHT**in_content
            * HEADLINE_WEIGHT ** (container_id in post_headline_ids)
            * RECORD_WEIGHT**in_record
        )

    return paths[max(base_scores, key=score_container)]


def _find_article_region(body_path: tuple[Node, ...]) -> Node:
    """Return the body's enclosing article element, or else the container in which it is a section or paragraph."""
    if articles := [node for node in body_path if node.tag == "article"]:
        return articles[-1]
    depth = len(body_path) - 1
    while depth and not any(
        descendant.tag == "h1" for descendant in body_path[depth].walk()
    ):
        if not (
            body_path[depth].repeated
            or body_path[depth].tag in (GROUP, "section")
            or body_path[depth - 1].tag == GROUP
        ):
            break
        depth -= 1
    return body_path[depth]
