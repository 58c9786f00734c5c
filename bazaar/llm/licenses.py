"""Licence notices in texts, exact phrases and notices with typing errors.

A notice with up to k errors, cut into k + 1 pieces, still holds one piece unchanged. An
automaton finds the pieces of all notices in one pass over the text, and bounded-error matching
around each one confirms the notice, with its span and number of edits. Phrases that count word for
word allow no errors, so each is a single piece, which the borders of its words confirm.
"""

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

from bazaar.llm.text_arrays import LETTERS_DIGITS, LOWER, text_slices

#: Phrases that count word for word.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Notices that count with errors too.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person": "mit",
    "licensed under the apache license version 2": "apache-2",
    "attribution noncommercial 4 0 international": "cc-by-nc",
    "attribution sharealike 4 0 international": "cc-by-sa",
    "under the gnu general public license": "gpl",
    "under the gnu lesser general public license": "lgpl",
    "under the gnu affero general public license": "agpl",
    "subject to the terms of the mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "permission to use copy modify and or distribute this software": "isc",
}
#: Characters of a notice for each error allowed.
CHARS_PER_ERROR = 10

_WORDS = np.where(LETTERS_DIGITS, LOWER, 32).astype(np.uint8)
SCHEMA = ("words long, phrases array<struct<label:string, word:long>>, "
          "notices array<struct<label:string, first_word:long, last_word:long, edits:int, similarity:double>>")


@lru_cache(maxsize=1)
def _seeds():
    """Automaton of all pieces, each with the notices and places in them that it comes from, and their patterns."""
    import ahocorasick
    import regex

    pieces: dict[str, list[tuple[str, int]]] = {}
    patterns = {}
    for notice in NOTICES:
        errors = len(notice) // CHARS_PER_ERROR
        patterns[notice] = regex.compile(f"(?b)(?:{regex.escape(notice, literal_spaces=True)}){{e<={errors}}}")
        borders = [len(notice) * k // (errors + 1) for k in range(errors + 2)]
        for a, b in zip(borders, borders[1:]):
            pieces.setdefault(notice[a:b], []).append((notice, a))
    for phrase in PHRASES:
        pieces.setdefault(phrase, []).append((phrase, 0))
    automaton = ahocorasick.Automaton()
    for piece, places in pieces.items():
        automaton.add_word(piece, (len(piece), places))
    automaton.make_automaton()
    return automaton, patterns


def _matches(pattern, text: str, start: int, stop: int):
    """The best match in a stretch of text, and those before and after it."""
    stretches = [(start, stop)]
    while stretches:
        start, stop = stretches.pop()
        if match := pattern.search(text, start, stop):
            yield match
            stretches += [(start, match.start()), (match.end(), stop)]


def find_licenses(text: str) -> tuple[list[tuple[str, int]], list[tuple[str, int, int, int, float]]]:
    """Phrases and notices in a text of words parted by single spaces.

    A phrase has its label and first word; a notice has label, first and last word, edits and similarity.
    """
    automaton, patterns = _seeds()
    windows: dict[str, list[list[int]]] = {}
    phrases = []
    for end, (size, places) in automaton.iter(text):
        for notice, offset in places:
            if notice in PHRASES:
                start = end + 1 - size
                if text[start - 1:start] in ("", " ") and text[end + 1:end + 2] in ("", " "):
                    phrases.append((PHRASES[notice], text.count(" ", 0, start)))
                continue
            errors = len(notice) // CHARS_PER_ERROR
            start = max(0, end + 1 - size - offset - errors)
            stop = end + 1 - size - offset + len(notice) + errors
            near = windows.setdefault(notice, [])
            if near and start <= near[-1][1]:
                near[-1][1] = max(near[-1][1], stop)
            else:
                near.append([start, stop])
    found = []
    for notice, near in windows.items():
        for start, stop in near:
            for match in _matches(patterns[notice], text, start, stop):
                edits = sum(match.fuzzy_counts)
                first = text.count(" ", 0, match.start() + (text[match.start()] == " "))
                found.append((NOTICES[notice], first, text.count(" ", 0, match.end() - 1), edits, 1 - edits / len(notice)))
    return sorted(phrases, key=lambda x: x[1]), sorted(found, key=lambda x: x[1:3])


def license_scan(text: Column | str) -> Column:
    """Licence phrases and notices of a whole text, as a struct of ``SCHEMA``.

    Words are runs of letters a-z (in any case), digits and non-ASCII characters, counted from 0.
    NULL and empty texts have no words and nothing found.
    """
    @F.arrow_udf(SCHEMA)
    def scan(texts: pa.Array) -> pa.Array:
        rows = []
        for _, data, borders in text_slices(texts):
            plain = _WORDS[data].tobytes()
            for a, b in zip(borders[:-1].tolist(), borders[1:].tolist()):
                words = plain[a:b].split()
                line = b" ".join(words).decode()
                phrases, notices = find_licenses(line)
                rows.append({"words": len(words), "phrases": [dict(zip(("label", "word"), x)) for x in phrases],
                             "notices": [dict(zip(("label", "first_word", "last_word", "edits", "similarity"), x)) for x in notices]})
        return pa.array(rows, _TYPE)

    return scan(text)


_PHRASE = pa.struct([("label", pa.string()), ("word", pa.int64())])
_NOTICE = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("edits", pa.int32()), ("similarity", pa.float64())])
_TYPE = pa.struct([("words", pa.int64()), ("phrases", pa.list_(_PHRASE)), ("notices", pa.list_(_NOTICE))])
