"""Credentials and keys left in texts.

Patterns find assignments of passwords and tokens, access keys and long
hexadecimal strings.  What follows no pattern is found by its randomness: over
each long string of a character class slides a window whose Shannon entropy is
kept up to date by the counts of the characters that enter and leave it.
Strings of an allowed form, such as words, paths, numbers and UUIDs, are passed over.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from math import log2

from pyspark.sql import DataFrame

from jobfeed.llm.texts import Texts, map_texts

# The kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "random_hex", "random_base64")

# Byte patterns, so that letters of either case are those from A to Z only.
ASSIGN = re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGNED_CHARS = 6
ACCESS = re.compile(rb"AKIA[A-Z0-9]{16,}")
HEX = re.compile(rb"[0-9a-f]{24,}")

# Class of characters: its long strings, the window, and the bits per character from which a window counts as random.
# Of a million random windows under 1 % lie below; run-together words reach about 3.3 bits.
CLASSES = {
    "random_hex": (re.compile(rb"[0-9A-Fa-f]{32,}"), 32, 3.2),
    "random_base64": (re.compile(rb"[A-Za-z0-9+/_-]{24,}={0,2}"), 24, 3.8),
}

# Forms of long strings that are no secrets.
ALLOWED = re.compile(rb"""
    [A-Za-z/_-]+ | [0-9/_-]+                                            # words, identifiers, paths; numbers and dates
  | (?:[a-z]+|[A-Z]+|[A-Z][a-z]+|[0-9]{1,8})(?:[/_-]+(?:[a-z]+|[A-Z]+|[A-Z][a-z]+|[0-9]{1,8}))+/?   # paths and slugs with numbers
  | [0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}                # UUID
  | .*(?:0123456789|123456789|abcdefgh|ABCDEFGH|EXAMPLE|example|xxxxx|XXXXX).*   # placeholders and alphabets
""", re.VERBOSE)


def random_spans(string: bytes, window: int, bits: float) -> list[tuple[int, int]]:
    """Where windows of at least ``bits`` of entropy per character lie; touching ones are joined."""
    part = [0.0] + [c * log2(c) for c in range(1, window + 1)]
    counts, total, spans = [0] * 256, 0.0, []
    limit = window * (log2(window) - bits)  # the entropy is log2(window) less total / window
    for i, char in enumerate(string):
        counts[char] += 1
        total += part[counts[char]] - part[counts[char] - 1]
        if i >= window:
            gone = string[i - window]
            counts[gone] -= 1
            total += part[counts[gone]] - part[counts[gone] + 1]
        if i >= window - 1 and total <= limit:
            start = i + 1 - window
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], i + 1)
            else:
                spans.append((start, i + 1))
    return spans


def base_spans(text: bytes) -> list[tuple[int, int, int]]:
    """``start, kind, end`` in bytes of what the patterns find."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= ASSIGNED_CHARS]
    for kind, pattern in ((1, ACCESS), (2, HEX)):
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text)]
    return sorted(found)


def spans_of(text: bytes) -> list[tuple[int, int, int]]:
    """``start, kind, end`` in bytes of all secrets, in order; random strings only where no pattern has found any."""
    found = base_spans(text)
    for name, (pattern, window, bits) in CLASSES.items():
        known, i, added = sorted(found), 0, []
        reach = 0  # the furthest end of the spans that start before the string
        for m in pattern.finditer(text):
            while i < len(known) and known[i][0] < m.end():
                reach = max(reach, known[i][2])
                i += 1
            if reach <= m.start() and not ALLOWED.fullmatch(m.group()):
                added += [(m.start() + a, KINDS.index(name), m.start() + b) for a, b in random_spans(m.group(), window, bits)]
        found += added
    return sorted(found)


def in_code_points(text: bytes, spans: list[tuple[int, int, int]]) -> list[dict]:
    """Spans in bytes as ``kind, start, end`` in code points."""
    at, points, place = 0, 0, {}
    for byte in sorted({p for start, _, end in spans for p in (start, end)}):
        points += len(text[at:byte].decode())
        at = byte
        place[byte] = points
    return [{"kind": KINDS[kind], "start": place[start], "end": place[end]} for start, kind, end in spans]


def find_secrets(docs: DataFrame, text: str = "text", passing: Iterable[str] | None = None) -> DataFrame:
    """``docs`` with ``secrets``: kind, start and end, in code points, of every secret in the text.

    They are listed by start, then in the order of ``KINDS``.  Spans of
    different kinds may overlap, but random strings are listed only where no
    pattern matches.  Null and empty texts have none.  Columns named by ``passing``
    (all, if not given) are kept; one called ``secrets`` is replaced.
    """
    def prepare():
        def derive(texts: Texts) -> dict:
            return {"secrets": [in_code_points(t, spans_of(t)) if t else [] for t in texts]}
        return derive

    return map_texts(docs, prepare, "secrets array<struct<kind: string, start: long, end: long>>", text, passing)
