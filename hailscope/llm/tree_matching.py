"""Align DOM trees with an incrementally built wrapper using simple tree matching (Yang, 1991)."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

from hailscope.llm.dom import Element


@dataclass(slots=True, eq=False)
class Slot:
    """A node in the layout tree of a page or a site."""

    label: str
    children: list[Slot] = field(default_factory=list)


def match(page: Slot, site: Slot) -> list[tuple[Slot, Slot]]:
    """Return a maximum top-down matching by label that preserves parents and sibling order."""
    if page.label != site.label:
        return []
    columns_by_label: dict[str, list[int]] = {}
    for column, child in enumerate(site.children, 1):
        columns_by_label.setdefault(child.label, []).append(column)

    # best[j] holds the size and submatches of the best matching with the first j site children.
    best: list[tuple[int, tuple]] = [(0, ())] * (len(site.children) + 1)
    for child in page.children:
        for column in reversed(columns_by_label.get(child.label, ())):
            pairs = match(child, site.children[column - 1])
            size, submatches = best[column - 1]
            candidate = size + len(pairs), (pairs, submatches)
            while column < len(best) and best[column][0] < candidate[0]:
                best[column], column = candidate, column + 1

    matched, submatches = [(page, site)], best[-1][1]
    while submatches:
        pairs, submatches = submatches
        matched += pairs
    return matched


def extract_layout(page: Element) -> tuple[str, dict[Element, int]]:
    """Return a page's layout as JSON and the preorder index of each element's slot.

    Siblings with identical structure, such as paragraphs or menu items, collapse into one repeating
    slot, so pages that differ only in the number of such siblings have the same layout.
    """
    structure_ids: dict[Element, int] = {}
    _assign_structure_ids(page, structure_ids, {})
    slot_elements: dict[Slot, list[Element]] = {}
    root = _merge_into_slot([page], structure_ids, slot_elements)
    slot_ids = {
        element: i
        for i, group in enumerate(slot_elements.values())
        for element in group
    }
    return json.dumps(_to_nested_list(root)), slot_ids


def align(layouts: Iterable[str]) -> tuple[str, dict[str, list[list[int]]]]:
    """Return the wrapper (the union of the layouts) and the wrapper path of each layout's slots.

    A path lists the wrapper's slot ids from the root down to the matching slot. Unmatched slots are
    added to the wrapper as optional slots. A wrapper is itself a layout, so wrappers can be aligned.
    """
    wrapper, aligned = Slot("html"), {}
    for layout in sorted(set(layouts), key=lambda layout: (-len(layout), layout)):
        page_root = _from_nested_list(json.loads(layout))
        matches = dict(match(page_root, wrapper))
        aligned[layout] = [
            matches.get(node, node) for node in _walk_preorder(page_root)
        ]
        _insert_unmatched(page_root, matches)
    paths: dict[Slot, list[int]] = {wrapper: []}
    for slot_id, slot in enumerate(_walk_preorder(wrapper)):
        paths[slot] = [*paths[slot], slot_id]
        paths.update(dict.fromkeys(slot.children, paths[slot]))
    paths_by_layout = {
        layout: [paths[slot] for slot in slots] for layout, slots in aligned.items()
    }
    return json.dumps(_to_nested_list(wrapper)), paths_by_layout


def _walk_preorder(slot: Slot) -> Iterator[Slot]:
    yield slot
    for child in slot.children:
        yield from _walk_preorder(child)


def _to_nested_list(slot: Slot) -> list:
    return [slot.label, *map(_to_nested_list, slot.children)]


def _from_nested_list(nested: list) -> Slot:
    return Slot(nested[0], [_from_nested_list(child) for child in nested[1:]])


def _assign_structure_ids(
    element: Element, structure_ids: dict[Element, int], signature_ids: dict[tuple, int]
) -> int:
    """Assign the same id to elements with identical structure."""
    child_ids = [
        _assign_structure_ids(c, structure_ids, signature_ids)
        for c in element.children
        if isinstance(c, Element)
    ]
    signature = (element.label, *dict.fromkeys(child_ids))
    structure_ids[element] = structure_id = signature_ids.setdefault(
        signature, len(signature_ids)
    )
    return structure_id


def _merge_into_slot(
    elements: list[Element],
    structure_ids: dict[Element, int],
    slot_elements: dict[Slot, list[Element]],
) -> Slot:
    """Recursively merge same-structure elements into a slot, recording them in ``slot_elements``."""
    slot = Slot(elements[0].label)
    slot_elements[slot] = elements
    child_groups: dict[int, list[Element]] = {}
    for element in elements:
        for child in element.children:
            if isinstance(child, Element):
                child_groups.setdefault(structure_ids[child], []).append(child)
    slot.children = [
        _merge_into_slot(group, structure_ids, slot_elements)
        for group in child_groups.values()
    ]
    return slot


def _insert_unmatched(page_slot: Slot, matches: dict[Slot, Slot]) -> None:
    """Insert a page's unmatched subtrees into the wrapper after their preceding matched sibling."""
    insert_after: dict[Slot | None, list[Slot]] = {}
    last_match = None
    for child in page_slot.children:
        if child in matches:
            last_match = matches[child]
            _insert_unmatched(child, matches)
        else:
            insert_after.setdefault(last_match, []).append(child)
    wrapper_slot = matches[page_slot]
    merged = (
        slot
        for existing in wrapper_slot.children
        for slot in (existing, *insert_after.get(existing, ()))
    )
    wrapper_slot.children = [*insert_after.get(None, ()), *merged]
