"""Splitting text for byte-level tokenizers.

White space only ever opens a piece of the split pattern, so a piece never runs over the end of
a word. A text can therefore be cut after every word, and equal cuts always split alike: callers
keep what they learn about a cut and look it up when it comes again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import regex

# Unicode's White_Space characters. Python's \s also takes four control characters.
OTHER_SPACE = r"\t\v\f\r\x85\xa0  -     　"
SPACE = OTHER_SPACE + r"\n "
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
CUTS = regex.compile(rf"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
UNEVEN = regex.compile(rf"[{OTHER_SPACE}]|^[ \n]|[ \n]{{2}}|[ \n]\Z")


def cuts(text: str) -> list[str]:
    """``text`` cut after every word; joined, the cuts give the text again."""
    if not text or UNEVEN.search(text):
        return CUTS.findall(text)
    out = []
    for line in text.split("\n"):
        first, *rest = line.split(" ")
        out.append("\n" + first)
        out += [" " + word for word in rest]
    out[0] = out[0][1:]
    return out


def pieces(cut: str) -> list[str]:
    """The pieces of one cut. A piece taken as a cut has itself as its only piece."""
    if cut.isalpha() or cut[0] == " " and cut[1:].isalpha():
        return [cut]
    return PIECES.findall(cut)


def portions(texts: Iterable[str | None], chars: int = 2_000_000) -> Iterator[list[str]]:
    """The texts in order, null ones as empty, in lists of about ``chars`` characters."""
    part, size = [], 0
    for text in texts:
        part.append(text or "")
        size += len(part[-1])
        if size >= chars:
            yield part
            part, size = [], 0
    if part:
        yield part
