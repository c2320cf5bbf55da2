"""The elements of a page that are open while it is parsed, found by tag without a search.

Pages with many unclosed elements would otherwise take time with the square of their length.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable

from pyspark import cloudpickle

# Python workers run this module's parsing code; ship it with the task so that
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class OpenElements:
    """A stack of open elements with an index by tag.  Places count from 1; 0 means that there is none."""

    def __init__(self) -> None:
        self.items: list = []
        self._tags: list[str] = []
        self._places: dict[str, list[int]] = {}

    def push(self, tag: str, item) -> None:
        self.items.append(item)
        self._tags.append(tag)
        self._places.setdefault(tag, []).append(len(self.items))

    def last(self, tag: str, stop: Iterable[str] = ()) -> int:
        """The place of the innermost open ``tag``, unless an element of ``stop`` is open inside it."""
        places = self._places.get(tag)
        if not places:
            return 0
        inner = (self._places.get(t) for t in stop if t != tag)
        return places[-1] if all(not p or p[-1] < places[-1] for p in inner) else 0

    def close(self, place: int) -> list[tuple[str, object]]:
        """Close the element at ``place`` and all inside it; returns them, the innermost first."""
        closed = []
        while len(self.items) >= place:
            tag = self._tags.pop()
            self._places[tag].pop()
            closed.append((tag, self.items.pop()))
        return closed
