"""Max-min fair allocation of a fixed budget among groups of different sizes."""

from __future__ import annotations

from collections.abc import Mapping
from typing import TypeVar

Group = TypeVar("Group")


def allocate_fair_shares(sizes: Mapping[Group, int], budget: int) -> dict[Group, int]:
    """Split ``budget`` evenly, passing unused quota to larger groups. Every group gets its full size if all fit."""
    shares = {}
    for group in sorted(sizes, key=lambda group: (sizes[group], str(group))):
        shares[group] = min(sizes[group], budget // (len(sizes) - len(shares)))
        budget -= shares[group]
    return shares
