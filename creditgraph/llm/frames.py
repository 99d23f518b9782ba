"""Texts kept as compressed frames that can be read from any character on.

A text is a row of zstandard frames, each compressed on its own, with the number of characters (code
points) up to the end of every frame.  A cut or a passage needs only the frames it touches, and two
texts are joined by joining their frames.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import zstandard

FRAME_CHARS = 16_384
PACKER, UNPACKER = zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()


class FramedText:
    """Frames and, for each, the characters up to its end."""

    def __init__(self, frames: list[bytes] | None = None, ends: list[int] | None = None):
        self.frames, self.ends = frames or [], ends or []

    @classmethod
    def of(cls, text: str, frame_chars: int = FRAME_CHARS) -> FramedText:
        framed = cls()
        for at in range(0, len(text), frame_chars):
            framed.append(text[at : at + frame_chars])
        return framed

    def __len__(self) -> int:
        return self.ends[-1] if self.ends else 0

    def append(self, text: str) -> None:
        """Add `text` as one frame; nothing for ''."""
        if text:
            self.frames.append(PACKER.compress(text.encode()))
            self.ends.append(len(self) + len(text))

    def extend(self, other: FramedText) -> None:
        """Add all frames of `other` as they are."""
        before = len(self)
        self.frames += other.frames
        self.ends += [before + end for end in other.ends]

    def text(self, i: int) -> str:
        """The text of one frame."""
        return UNPACKER.decompress(self.frames[i]).decode()

    def texts(self) -> Iterator[str]:
        """The text of every frame in order, one at a time."""
        return map(self.text, range(len(self.frames)))

    def part(self, start: int, stop: int) -> FramedText:
        """The characters from `start` to `stop`; only frames that a border cuts are decompressed."""
        found = FramedText()
        at = bisect_right(self.ends, start)
        while at < len(self.frames) and start < stop:
            first = self.ends[at - 1] if at else 0
            if first == start and self.ends[at] <= stop:
                found.extend(FramedText([self.frames[at]], [self.ends[at] - first]))
            else:
                found.append(self.text(at)[start - first : stop - first])
            start, at = self.ends[at], at + 1
        return found
