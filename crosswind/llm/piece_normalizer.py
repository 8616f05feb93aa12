"""SentencePiece text normalization that tracks the source offset of every normalized byte."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np

SPACE_MARK = "▁".encode()


class CharacterMap:
    """A model's precompiled normalization rules: a double-array byte trie followed by null-terminated replacements."""

    def __init__(self, precompiled_charsmap: bytes):
        trie_end = 4 + int.from_bytes(precompiled_charsmap[:4], "little")
        units = np.frombuffer(precompiled_charsmap[4:trie_end], "<u4").astype(np.int64)
        self._labels = units & 0x800000FF
        self._children = (units >> 10) << ((units & 0x200) >> 6)
        self._ends_rule = (units & 0x100) != 0
        self._values = units & 0x7FFFFFFF
        self._replacements = precompiled_charsmap[trie_end:]

    def longest_rules(self, text: np.ndarray) -> dict[int, tuple[int, bytes]]:
        """Map each offset where a rule matches to the end offset and replacement of the longest match."""
        if not len(self._labels):
            return {}
        matches = {}
        starts = np.flatnonzero(text & 0xC0 != 0x80)
        nodes = np.full(len(starts), self._children[0])
        length = 0
        while len(starts):
            next_bytes = text[starts + length]
            length += 1
            units = nodes ^ next_bytes
            is_match = self._labels[units] == next_bytes
            starts, units = starts[is_match], units[is_match]
            nodes = units ^ self._children[units]
            is_terminal = self._ends_rule[units]
            for start, offset in zip(
                starts[is_terminal].tolist(), self._values[nodes[is_terminal]].tolist()
            ):
                matches[start] = (
                    start + length,
                    self._replacements[offset : self._replacements.index(0, offset)],
                )
            has_more = starts + length < len(text)
            starts, nodes = starts[has_more], nodes[has_more]
        return matches


@dataclass(frozen=True)
class Normalizer:
    """Applies normalization rules by longest-prefix match, then the model's whitespace settings."""

    character_map: CharacterMap
    verbatim: re.Pattern[bytes] | None
    adds_space: bool
    space_is_suffix: bool
    squeezes_spaces: bool
    space: bytes

    def __call__(self, source: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Return the normalized text and its alignment: the source offset of each byte, plus the end offset."""
        text, alignment, content_start = self._rewrite(source)
        if content_start == len(source):
            return b"", np.array([content_start], np.int32)
        if self.squeezes_spaces:
            text, alignment = _collapse_spaces(text, alignment)
        if self.adds_space and not self.space_is_suffix:
            text = b" " + text
            alignment = np.concatenate([np.int32([content_start]), alignment])

        alignment = np.repeat(
            alignment,
            np.where(np.frombuffer(text, np.uint8) == ord(" "), len(self.space), 1),
        )
        text = text.replace(b" ", self.space)
        alignment = np.concatenate([alignment, np.int32([len(source)])])
        end = len(text)
        while self.squeezes_spaces and text.endswith(self.space, 0, end):
            end -= len(self.space)
        text, alignment = text[:end], alignment[: end + 1]
        if self.adds_space and self.space_is_suffix:
            text = text + self.space
            alignment = np.pad(alignment, (0, len(self.space)), "edge")
        return text, alignment

    def _rewrite(self, source: np.ndarray) -> tuple[bytes, np.ndarray, int]:
        """Return the text with rules applied, its alignment, and the source offset after any leading spaces to strip."""
        source_bytes = source.tobytes()
        character_starts = np.maximum.accumulate(
            np.arange(len(source), dtype=np.int32) * (source & 0xC0 != 0x80)
        )
        matches = self.character_map.longest_rules(source)
        if matches and self.verbatim:
            matches |= {
                match.start(): (match.end(1), match[1])
                for match in self.verbatim.finditer(source_bytes)
            }

        text_parts, alignment_parts, cursor = [], [], 0
        for start, (end, replacement) in sorted(matches.items()):
            if start >= cursor:
                text_parts += [source_bytes[cursor:start], replacement]
                alignment_parts += [
                    character_starts[cursor:start],
                    np.full(len(replacement), start, np.int32),
                ]
                cursor = end

        content_start = 0
        while (
            self.squeezes_spaces
            and (
                rule := matches.get(
                    content_start,
                    (
                        content_start + 1,
                        source_bytes[content_start : content_start + 1],
                    ),
                )
            )[1]
            == b" "
        ):
            content_start = rule[0]
        return (
            b"".join([*text_parts, source_bytes[cursor:]]),
            np.concatenate([*alignment_parts, character_starts[cursor:]]),
            content_start,
        )


def _collapse_spaces(text: bytes, alignment: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Remove leading and repeated spaces, except those in the middle of a single replacement."""
    text_bytes = np.frombuffer(text, np.uint8)
    is_space = text_bytes == ord(" ")
    is_replacement_prefix = (
        np.maximum.accumulate(np.where(is_space, -1, alignment)) < alignment
    )
    keep_mask = ~(
        is_space & np.concatenate([[True], is_space])[:-1] & is_replacement_prefix
    )
    return text_bytes[keep_mask].tobytes(), alignment[keep_mask]
