"""Cuts a text where no token of the usual subword tokenizers can cross.

The cuts lie before each space that follows something other than white space.
Byte-level BPE splits a text there before it merges anything, and BPE over
pieces has no piece with a space inside a word.  So a text's tokens are the
tokens of its stretches, one after the other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

_GAP_BEFORE_SPACE = re.compile(r"\s ")
_CUT = re.compile(r"(?<=\S)(?= )")
# Longer texts are taken apart in windows, so that the stretches held at once are bounded.
WINDOW_CHARS = 1 << 20


def windows(text: str, chars: int = WINDOW_CHARS) -> Iterator[str]:
    """``text`` in parts of at least ``chars`` characters, each ending at a cut."""
    start = 0
    while len(text) - start > chars and (end := _CUT.search(text, start + chars)):
        yield text[start : end.start()]
        start = end.start()
    yield text[start:]


def cut(text: str) -> list[str]:
    """The stretches of ``text`` in order; all but the first start with a space."""
    if _GAP_BEFORE_SPACE.search(text):
        return _CUT.split(text)
    first, *others = text.split(" ")
    found = [" " + word for word in others]
    return [first, *found] if first else found
