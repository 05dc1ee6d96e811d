"""Splitting text the way byte-level BPE vocabularies expect it.

``pretokens`` applies the split pattern itself. ``split_spaced`` cuts a text at
its single spaces first: no pre-token crosses such a place, so whatever is
known of " word" can be looked up without running the pattern again.
"""

from __future__ import annotations

import re

import regex

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
pretokens = regex.compile(SPLIT_PATTERN).findall

# White space before and after a space (or the end after it) puts them all in one pre-token.
# \s of re also has U+001C to U+001F, which only sends a text the slow way.
_RUN = re.compile(r"\s (?:\s|\Z)")


def split_spaced(text: str) -> tuple[str, list[str]] | None:
    """(start, words): the text is start + ' ' + word + ' ' + word ...

    Each of start, ' ' + word splits into pre-tokens on its own. None if white
    space runs together, so that the whole text has to be split at once.
    """
    if _RUN.search(text) or text == " ":
        return None
    words = text.split(" ")
    return words[0], words[1:]
