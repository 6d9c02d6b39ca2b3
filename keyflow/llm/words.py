"""Words of whole texts, read in pieces so that very long texts take little memory."""

from __future__ import annotations

import re
from collections.abc import Iterator

_SPACE = re.compile(rb"[\x09-\x0d ]")


def words(text: str | None, piece_bytes: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text in turn, as lists: runs between ASCII white space, A to Z in lower case."""
    data = (text or "").encode()
    start = 0
    while start < len(data):
        cut = _SPACE.search(data, start + piece_bytes)
        end = cut.start() if cut else len(data)
        found = data[start:end].lower().split()
        if found:
            yield found
        start = end + 1
