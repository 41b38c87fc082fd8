"""Wrapper induction as in RoadRunner (Crescenzi et al., 2001): union-free regular expressions over tags and text.

Each page starts as a wrapper that matches little beyond that page. Aligning two wrappers yields one that matches the
pages of both: text mismatches become slots, and tag mismatches become repeated or optional groups.
"""

import json
import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

from stowhouse.llm.markup import CONTAINER_TAGS, LINKS, TEXT, Element, Page

# The synthetic tag for a group of siblings that repeat together, and the maximum size of such a group.
GROUP, MAX_GROUP = "#group", 4
# Minimum number of distinct pages that must share a text for it to count as part of the template.
MIN_SUPPORT = 3


class Evidence(NamedTuple):
    """Match statistics for a node: totals, checksums of the texts common to all pages, and a few page fingerprints.

    Characters are counted only in slots. A container tracks the constant texts among its own paragraphs, regardless
    of their position.
    """

    pages: int = 0
    chars: int = 0
    link_chars: int = 0
    constants: frozenset[int] = frozenset()
    witnesses: tuple[int, ...] = ()

    def pooled(self, other: "Evidence") -> "Evidence":
        if not other.pages:
            return self
        totals = (a + b for a, b in zip(self[:3], other[:3]))
        witnesses = tuple(sorted({*self.witnesses, *other.witnesses})[:MIN_SUPPORT])
        return Evidence(*totals, self.constants & other.constants, witnesses)


class Node(NamedTuple):
    """An element, group or slot. ``blocks`` holds the indices of a single page's text blocks in a slot."""

    label: tuple[str, str, str]
    children: tuple["Node", ...] = ()
    optional: bool = False
    repeated: bool = False
    evidence: Evidence = Evidence()
    blocks: tuple[int, ...] = ()

    @property
    def tag(self) -> str:
        return self.label[0]

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += reversed(node.children)

    def pattern(self) -> str:
        """Render the expression as a string, such as ``<ul>(<li>#text</li>)+</ul>``."""
        inner = "".join(child.pattern() for child in self.children) or self.tag
        if self.children and self.tag != GROUP:
            inner = f"<{' '.join(filter(None, self.label))}>{inner}</{self.tag}>"
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({inner}){quantifier}" if quantifier else inner


def checksum(text: str) -> int:
    """Return the CRC32 of ``text`` in the low 32 bits, with the text length in the bits above."""
    return len(text) << 32 | zlib.crc32(text.encode())


def build_page_wrapper(page: Page, filled: bool = False) -> Node:
    """Build the wrapper for one page, omitting empty elements. If ``filled``, slots keep their block indices."""
    # Fingerprint by the longest block, so pages that differ only in ads and dates count as the same page.
    fingerprint = checksum(max(page.blocks, key=len, default=""))

    def build_node(item: Element | int) -> Node:
        if isinstance(item, int):
            return Node(
                (
                    (
                        LINKS
                        if 2 * page.link_chars[item] > len(page.blocks[item])
                        else TEXT
                    ),
                    "",
                    "",
                ),
                blocks=(item,),
            )
        children = [
            node
            for node in map(build_node, item.children)
            if node.children or node.blocks
        ]
        return Node(
            item.label,
            tuple(_collapse_repeats(children) if len(children) > 1 else children),
        )

    def add_evidence(node: Node, container_constants: set[int]) -> Node:
        if node.blocks:
            texts = [page.blocks[i] for i in node.blocks]
            link_chars = sum(page.link_chars[i] for i in node.blocks)
            evidence = Evidence(
                1,
                sum(map(len, texts)),
                link_chars,
                frozenset(map(checksum, texts)),
                (fingerprint,),
            )
            container_constants |= evidence.constants
            return node._replace(
                evidence=evidence, blocks=node.blocks if filled else ()
            )
        if node.tag not in CONTAINER_TAGS:
            return node._replace(
                children=tuple(
                    add_evidence(child, container_constants) for child in node.children
                ),
                evidence=Evidence(1),
            )
        constants = set()
        children = tuple(add_evidence(child, constants) for child in node.children)
        return node._replace(
            children=children,
            evidence=Evidence(1, 0, 0, frozenset(constants), (fingerprint,)),
        )

    return add_evidence(build_node(page.root), set())


def align(one: Node, other: Node) -> Node:
    """Merge two wrappers with the same label into one that matches everything either of them matches."""
    children = (
        _align_siblings(one.children, other.children)
        if one.children or other.children
        else ()
    )
    flags = one.optional or other.optional, one.repeated or other.repeated
    return Node(
        one.label,
        children,
        *flags,
        one.evidence.pooled(other.evidence),
        one.blocks + other.blocks,
    )


def _align_siblings(left: Sequence[Node], right: Sequence[Node]) -> tuple[Node, ...]:
    """Align two sibling lists. On a mismatch, the side that reaches the other's tag sooner gets an optional node."""
    if len(left) == len(right) == 1 and left[0].label == right[0].label:
        return (align(left[0], right[0]),)
    sides = _apply_model_groups(right, left), _apply_model_groups(left, right)
    # Disambiguate siblings that share a label, such as bare divs, by their leading tags.
    duplicate_labels = {
        label
        for side in sides
        for label, count in Counter(node.label for node in side).items()
        if count > 1
    }
    keys = [
        [
            _get_leading_labels(node) if node.label in duplicate_labels else node.label
            for node in side
        ]
        for side in sides
    ]
    positions_by_key = [{}, {}]
    for side in (0, 1):
        for pos, key in enumerate(keys[side]):
            positions_by_key[side].setdefault(key, []).append(pos)

    def distance_to_match(side: int) -> float:
        positions = positions_by_key[side].get(keys[1 - side][cursors[1 - side]], ())
        index = bisect_left(positions, cursors[side])
        return (
            positions[index] - cursors[side] if index < len(positions) else float("inf")
        )

    cursors, merged = [0, 0], []
    while cursors[0] < len(sides[0]) and cursors[1] < len(sides[1]):
        if keys[0][cursors[0]] == keys[1][cursors[1]]:
            merged.append(align(sides[0][cursors[0]], sides[1][cursors[1]]))
            cursors[:] = cursors[0] + 1, cursors[1] + 1
        else:
            side = int(distance_to_match(1) < distance_to_match(0))
            merged.append(sides[side][cursors[side]]._replace(optional=True))
            cursors[side] += 1
    return (
        *merged,
        *(
            node._replace(optional=True)
            for side in (0, 1)
            for node in sides[side][cursors[side] :]
        ),
    )


def _get_leading_labels(node: Node) -> tuple:
    """Return the labels from a node down to its first text, stopping early at a paragraph or list item."""
    labels = [node.label]
    while node.children and node.tag not in ("p", "li"):
        node = node.children[0]
        labels.append(node.label)
    return tuple(labels)


def _make_group_node(nodes: Sequence[Node]) -> Node:
    return Node(
        (GROUP, " ".join(".".join(node.label) for node in nodes), ""), tuple(nodes)
    )


def _merge_repeated_nodes(nodes: list[Node]) -> Node:
    """Merge consecutive nodes into one repeated node. Aligns pairwise to avoid growing a list one node at a time."""
    if len(nodes) == 1:
        return nodes[0]
    while len(nodes) > 1:
        nodes = [*map(align, nodes[::2], nodes[1::2]), *nodes[len(nodes) // 2 * 2 :]]
    return nodes[0]._replace(repeated=True)


def _collapse_repeats(nodes: list[Node]) -> list[Node]:
    """Collapse consecutive repeats of a sibling, or of a sequence of siblings, into repeated groups."""
    nodes = [
        _merge_repeated_nodes(list(run))
        for _, run in groupby(nodes, _get_leading_labels)
    ]
    labels, collapsed, pos = [node.label for node in nodes], [], 0
    while pos < len(nodes):
        for width in range(2, MAX_GROUP + 1):
            pattern, end = labels[pos : pos + width], pos + width
            if len(set(pattern)) > 1 and all(label[0] != GROUP for label in pattern):
                while labels[end : end + width] == pattern:
                    end += width
            if end > pos + width:
                collapsed.append(
                    _merge_repeated_nodes(
                        [
                            _make_group_node(nodes[i : i + width])
                            for i in range(pos, end, width)
                        ]
                    )
                )
                pos = end
                break
        else:
            collapsed.append(nodes[pos])
            pos += 1
    return collapsed


def _apply_model_groups(model: Sequence[Node], nodes: Sequence[Node]) -> Sequence[Node]:
    """Wrap each run of ``nodes`` that matches one repetition of a group in ``model`` in a group node."""
    group_labels = {node.label for node in model if node.tag == GROUP} - {
        node.label for node in nodes
    }
    if not group_labels:
        return nodes
    grouped, pos = [], 0
    while pos < len(nodes):
        candidates = (
            _make_group_node(nodes[pos : pos + width])
            for width in range(MAX_GROUP, 1, -1)
        )
        group = next(
            (candidate for candidate in candidates if candidate.label in group_labels),
            None,
        )
        evidence = group and Evidence(
            max(node.evidence.pages for node in group.children)
        )
        grouped.append(group._replace(evidence=evidence) if group else nodes[pos])
        pos += len(group.children) if group else 1
    return grouped


def prune_wrapper(wrapper: Node, max_nodes: int) -> Node:
    """Drop the lowest-support nodes if the wrapper exceeds ``max_nodes``. Later pages can reintroduce them."""
    support = sorted((node.evidence.pages for node in wrapper.walk()), reverse=True)
    if len(support) <= max_nodes:
        return wrapper

    def prune(node: Node) -> Node:
        supported = (
            prune(child)
            for child in node.children
            if child.evidence.pages > support[max_nodes]
        )
        return node._replace(
            children=tuple(
                child
                for child in supported
                if child.children or child.tag in (TEXT, LINKS)
            )
        )

    return prune(wrapper)


def serialize_wrapper(wrapper: Node) -> bytes:
    """Serialize a wrapper to compressed JSON, omitting page-specific block indices."""

    def encode_node(node: Node) -> list:
        evidence = [
            *node.evidence[:3],
            sorted(node.evidence.constants),
            node.evidence.witnesses,
        ]
        return [
            node.label,
            [encode_node(child) for child in node.children],
            node.optional,
            node.repeated,
            evidence,
        ]

    return zlib.compress(json.dumps(encode_node(wrapper), separators=",:").encode())


def from_bytes(stored: bytes) -> Node:
    def decode_node(label, children, optional, repeated, evidence) -> Node:
        evidence = Evidence(*evidence[:3], frozenset(evidence[3]), tuple(evidence[4]))
        return Node(
            tuple(label),
            tuple(decode_node(*child) for child in children),
            optional,
            repeated,
            evidence,
        )

    return decode_node(*json.loads(zlib.decompress(stored)))
