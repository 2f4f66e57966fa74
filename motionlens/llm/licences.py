"""Licence notices in documents: exact phrases, and near spellings found from exact pieces.

A phrase that may hold e edits is cut into e + 1 pieces, one of which any near spelling keeps unchanged. A
plain substring search for the pieces finds the places worth a look; bounded-error matching then decides
there and reports where the notice stands and how many edits it took.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionlens.llm.text import Block, map_texts

#: Notices by label. Those in BASE count word for word; all are also searched with edits.
BASE = {"gpl": "gnu general public license", "apache": "apache license", "cc-by": "cc by", "mit": "mit license"}
MORE = {
    "bsd": "bsd license",
    "lgpl": "gnu lesser general public license",
    "mpl": "mozilla public license",
    "cc-by": "creative commons attribution",
}
CHARS_PER_EDIT = 10

#: ASCII letters in lower case, other ASCII signs but digits as spaces, bytes beyond ASCII as they are.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))

NOTICES = "doc_id long, n_words long, notices array<struct<label:string,word:long,words:long,edits:int,length:int>>"


def pieces(phrase: str, edits: int) -> list[tuple[int, str]]:
    """The phrase cut into edits + 1 parts, with their places."""
    cuts = [len(phrase) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, phrase[a:b]) for a, b in zip(cuts, cuts[1:])]


@lru_cache(maxsize=256)
def _near(phrase: str, edits: int) -> regex.Pattern:
    return regex.compile(rf"(?b)(?<= )(?:{regex.escape(phrase, special_only=True)}){{1<=e<={edits}}}(?= )")


def near_places(text: str, phrase: str, edits: int) -> dict[int, tuple[int, int]]:
    """Start -> (stop, edits) of near spellings, whole words only, in a text of words between single spaces."""
    found: dict[int, tuple[int, int]] = {}
    for place, piece in pieces(phrase, edits):
        at = text.find(piece)
        while at >= 0:
            first = max(0, at - place - edits - 1)
            m = _near(phrase, edits).search(text, first, at - place + len(phrase) + edits + 1)
            if m and text[m.start()] != " " and text[m.end() - 1] != " ":
                found[m.start()] = (m.end(), sum(m.fuzzy_counts))
            at = text.find(piece, at + 1)
    return found


class WordCount:
    """The number of words before places in a text of words between single spaces, asked for in rising order, so
    that the text is counted through once however many places there are."""

    def __init__(self, text: bytes | str):
        self.text, self.space = text, b" " if isinstance(text, bytes) else " "
        self.at = self.words = 0

    def before(self, place: int) -> int:
        self.words += self.text.count(self.space, self.at, place)
        self.at = place
        return self.words


def notices(text: bytes) -> tuple[int, list[tuple[str, int, int, int, int]]]:
    """The number of words, and (label, first word, words, edits, phrase length) of every notice in order."""
    words = text.translate(FOLD).split()
    plain = b" %b " % b" ".join(words)
    out = []
    for label, phrase in BASE.items():
        count = WordCount(plain)
        out += [(label, count.before(at), phrase.count(" ") + 1, 0, len(phrase)) for at in _all(plain, f" {phrase} ".encode())]
    spelt = None
    for label, phrase in [*BASE.items(), *MORE.items()]:
        edits = len(phrase) // CHARS_PER_EDIT
        exact = [] if BASE.get(label) == phrase else [f" {phrase} "]
        if not (edits and any(p.encode() in plain for _, p in pieces(phrase, edits))):
            continue
        spelt = spelt or plain.decode("utf-8", "replace")
        found = near_places(spelt, phrase, edits)
        for wanted in exact:
            found |= {at + 1: (at + len(wanted) - 1, 0) for at in _all(spelt, wanted)}
        count = WordCount(spelt)
        out += [(label, count.before(a) - 1, spelt.count(" ", a, b) + 1, e, len(phrase)) for a, (b, e) in sorted(found.items())]
    return len(words), sorted(out, key=lambda n: (n[1], n[0]))


def _all(text: bytes | str, wanted: bytes | str) -> Iterator[int]:
    at = text.find(wanted)
    while at >= 0:
        yield at
        at = text.find(wanted, at + 1)


def find_notices(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, notices) of every whole text; notices are in text order, with the word they start at,
    their words, the edits they took (0: word for word) and their phrase's length.

    Null, empty and wordless texts have no words and no notices; repeated rows each get their own result.
    """

    def run(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        names = ("label", "word", "words", "edits", "length")
        kind = pa.list_(pa.struct(list(zip(names, (pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.int32())))))
        for block in blocks:
            counts, found = zip(*map(notices, block.raw()))
            rows = pa.array([[dict(zip(names, n)) for n in f] for f in found], kind)
            yield pa.RecordBatch.from_arrays([block.ids.cast(pa.int64()), pa.array(counts, pa.int64()), rows], ["doc_id", "n_words", "notices"])

    return map_texts(docs, run, NOTICES)


def is_base(notice: Column) -> Column:
    """Whether a notice is one of the base phrases, word for word."""
    phrases = F.create_map(*(F.lit(x) for label, phrase in BASE.items() for x in (label, len(phrase))))
    return (notice["edits"] == 0) & (notice["length"] == phrases[notice["label"]])
