"""Find short licence notices in texts, also misspelled ones.

A notice allowed ``k`` edits is cut into ``k + 1`` pieces. Wherever the notice stands with at most
``k`` edits, one piece stands unchanged, so an Aho-Corasick scan for all pieces finds every
candidate place. The regex library's bounded-error matching then verifies the place and counts its
edits. Version numbers must match exactly.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Sequence
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Phrases that name a licence exactly, and their labels.
PHRASES = (
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
)

# Notices that may contain edits, and their labels; each is lower-case words joined by spaces.
NOTICES = (
    ("released under the mit license", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    ("licensed under the apache license version 2", "apache-2"),
    ("licensed under cc by nc", "cc-by-nc"),
    ("licensed under the gnu general public license version 2", "gpl-2"),
    ("licensed under the gnu general public license version 3", "gpl-3"),
    ("licensed under the gnu lesser general public license version 3", "lgpl-3"),
    ("licensed under the gnu affero general public license version 3", "agpl-3"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("subject to the terms of the mozilla public license v 2", "mpl-2"),
    ("creative commons attribution noncommercial", "cc-by-nc"),
    ("creative commons attribution sharealike", "cc-by-sa"),
)
EDIT_EVERY = 12  # one edit is allowed for each so many characters of a notice
PHRASE_EDIT_EVERY = 8  # the same for a phrase

# Short words that tell licences apart. Their letters may change places; a notice has other words to know it by,
# so there as many letters as given may be wrong too.
NAMES = {"mit": 1, "cc": 1, "gnu": 1, "nc": 0}

# Lower-cases A-Z and turns every ASCII character that can't stand in a word into a space.
_WORD_BYTES = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())
_DDL = ("n_words long, places array<struct<label:string,start:long,end:long,edits:int,exact:boolean>>")
_PLACE = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("edits", pa.int32()),
                    ("exact", pa.bool_())])


@lru_cache(maxsize=8)
def _prepared(notices: tuple[tuple[str, str], ...], edit_every: int):
    """Automaton of all pieces, and for each notice its pattern, span of search, label and names."""
    pieces: dict[str, list[tuple[int, int]]] = {}
    patterns = []
    for n, (notice, label) in enumerate(notices):
        fuzzy, _, last = notice.rpartition(" ")
        fuzzy, exact = (f"{fuzzy} ", last) if last.isdigit() else (notice, "")
        edits = len(fuzzy) // edit_every
        cuts = [i * len(fuzzy) // (edits + 1) for i in range(edits + 2)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            pieces.setdefault(fuzzy[a:b], []).append((n, b))
        pattern = regex.compile(rf"(?e)(?<= )(?:{fuzzy}){{e<={edits}}}{exact}(?= )")
        names = [(w, NAMES[w] if edit_every > PHRASE_EDIT_EVERY else 0) for w in notice.split() if w in NAMES]
        patterns.append((pattern, len(notice) + edits + 2, label, names))
    automaton = ahocorasick.Automaton()
    for piece, owners in pieces.items():
        automaton.add_word(piece, owners)
    automaton.make_automaton()
    return automaton, patterns


class _Apart:
    """Places that don't overlap; of two that do, the one added first stays."""

    def __init__(self, places: Iterable[tuple] = ()):
        self.places: list[tuple] = []
        self.ends: list[int] = []  # sorted, and so are the starts behind them
        self.starts: list[int] = []
        for place in places:
            self.add(place)

    def add(self, place: tuple) -> None:
        at = bisect_right(self.ends, place[0])
        if at == len(self.ends) or place[1] <= self.starts[at]:
            self.places.append(place)
            self.starts.insert(at, place[0])
            self.ends.insert(at, place[1])


def _exact_places(joined: str, phrases: Sequence[tuple[str, str]]) -> list[tuple]:
    """Places (from, to, edits, label, exact) where a phrase's words stand consecutively."""
    found = []
    for phrase, label in phrases:
        at = joined.find(f" {phrase} ")
        while at >= 0:
            found.append((at + 1, at + 1 + len(phrase), 0, label, True))
            at = joined.find(f" {phrase} ", at + 1)
    return found


def _holds(name: str, found: list[str], wrong: int) -> bool:
    """Whether ``name`` is among the ``found`` words, with its letters in any order or ``wrong`` of them changed."""
    same_size = (word for word in found if len(word) == len(name))
    return any(sorted(w) == sorted(name) or sum(a != b for a, b in zip(w, name, strict=True)) <= wrong for w in same_size)


def _near_places(joined: str, notices: tuple[tuple[str, str], ...], edit_every: int) -> list[tuple]:
    """Places of notices with few edits; of overlapping ones the one with fewest edits stands."""
    automaton, patterns = _prepared(notices, edit_every)
    windows: dict[int, list[list[int]]] = {}
    for end, owners in automaton.iter(joined):
        for notice, offset in owners:
            reach = patterns[notice][1]
            start, stop = max(0, end + 1 - offset - reach + len(notices[notice][0])), end + 1 - offset + reach
            own = windows.setdefault(notice, [])
            if own and start <= own[-1][1]:
                own[-1][1] = max(own[-1][1], stop)
            else:
                own.append([start, stop])
    found = []
    for notice, spans in windows.items():
        pattern, _, label, names = patterns[notice]
        for start, stop in spans:
            for m in pattern.finditer(joined, max(0, start - 2), min(len(joined), stop + 2)):
                if all(_holds(name, m[0].split(), wrong) for name, wrong in names):
                    found.append((m.start(), m.end(), sum(m.fuzzy_counts), label, False))
    best = _Apart()
    for place in sorted(found, key=lambda p: (p[2], p[0] - p[1], p[0], p[3])):
        best.add(place)
    return best.places


def find_places(
    text: str, phrases: Sequence[tuple[str, str]] = PHRASES, notices: tuple[tuple[str, str], ...] = NOTICES,
    edit_every: int = EDIT_EVERY,
) -> tuple[int, list[dict]]:
    """Number of words of ``text`` and the places of phrases and notices, counted in words."""
    words = text.encode().translate(_WORD_BYTES).split()
    joined = f" {b' '.join(words).decode()} "
    places = _exact_places(joined, phrases) + _near_places(joined, notices, edit_every)
    # Misspelled phrases count where nothing else was found.
    known = _Apart(sorted(places))
    taken = len(known.places)
    for near in _near_places(joined, phrases, PHRASE_EDIT_EVERY):
        known.add(near)
    places += known.places[taken:]
    spaces = [m.start() for m in re.finditer(" ", joined)] if places else []
    word = lambda at: bisect_left(spaces, at) - 1
    return len(words), [
        {"label": label, "start": word(start), "end": word(end) + 1, "edits": edits, "exact": exact}
        for start, end, edits, label, exact in sorted(places)]


def scan_licenses(
    docs: DataFrame, text: str = "text", phrases: Sequence[tuple[str, str]] = PHRASES,
    notices: Sequence[tuple[str, str]] = NOTICES, edit_every: int = EDIT_EVERY,
) -> DataFrame:
    """Add ``n_words`` and ``places`` (label, start and end in words, edits, exact) to each document.

    ``exact`` places are those of ``phrases``; the others hold a notice with at most one edit for
    each ``edit_every`` of its characters, or a phrase with one for each PHRASE_EDIT_EVERY. A null text
    counts as empty and has no places. One pass over whole texts without a shuffle.
    """
    phrases, notices = tuple(map(tuple, phrases)), tuple(map(tuple, notices))

    def scan(texts: pa.Array) -> pa.Array:
        found = [find_places(t.as_py() or "", phrases, notices, edit_every) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([n for n, _ in found], pa.int64()), pa.array([p for _, p in found], pa.list_(_PLACE))],
            names=["n_words", "places"])

    scanned = docs.withColumn("_scan", F.arrow_udf(scan, _DDL)(F.col(text)))
    return scanned.withColumns({c: F.col(f"_scan.{c}") for c in ("n_words", "places")}).drop("_scan")
