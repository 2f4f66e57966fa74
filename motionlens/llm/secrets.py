"""Secrets in documents: known forms, and strings that look drawn at random.

Known forms are found by pattern. Any other long run of key characters, or the part of it that is left without
the names and path around it, is tested for randomness in the encoding its characters suggest: a chi-squared
test of how evenly it uses the alphabet, a runs test and a serial-correlation test. The first gives the chance
that ordinary text of that length looks so even; the other two throw out patterned strings such as counting or
repeated sequences. A false-discovery threshold, set per length class over all candidates of the table, decides
which strings are reported.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionlens.llm.stages import Scratch
from motionlens.llm.text import Block, map_texts

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_WORDS = (b"passw", b"secret", b"token", b"api_key", b"apikey")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Key characters; "=" belongs to them only as padding at the end, elsewhere it parts a name from its value.
KEY = re.compile(r"[A-Za-z0-9+/_-]+(?:=++(?![A-Za-z0-9+/_-]))?")
KEY_CHARS = 20
#: What may join a key to other text: words and numbers of a name or path, then the signs that one encoding lacks.
JOINTS = (
    re.compile(r"[+/_-]?(?<![A-Za-z0-9])(?:[A-Za-z][a-z]{2,15}|[A-Z]{3,15}|[0-9]{2,15})(?![A-Za-z0-9])[+/_-]?"),
    re.compile(r"[_-]+"),
    re.compile(r"[+/]+"),
)
CLEARER = 100  # parts replace the whole when one of them is so many times less likely to be ordinary
ASSIGN_CHARS, ACCESS_CHARS = 12, 18
KINDS = ("assign", "access", "hex", "random")

#: Marks, for quick looks at raw bytes, of hexadecimal digits and of key characters.
HEX_MARK = bytes(120 if chr(b) in "0123456789abcdef" else 32 for b in range(256))
KEY_MARK = bytes(120 if b < 128 and (chr(b).isalnum() or chr(b) in "+/_=-") else 32 for b in range(256))

#: Alphabets by encoding, in value order, and how much less evenly ordinary text uses them:
#: size * sum(share^2) - 1, from the frequencies that natural text has for the alphabet's letters.
UPPER, LOWER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
ENCODINGS = (
    (DIGITS + "abcdef", 3.2),
    (DIGITS + "ABCDEF", 3.2),
    (UPPER + "234567", 1.1),
    (UPPER + LOWER + DIGITS + "+/", 3.0),
    (UPPER + LOWER + DIGITS + "-_", 3.0),
)
PATTERNED = 1e-3
FALSE_SHARE = 0.01
STEPS = 4  # histogram steps per power of ten
LAST_STEP = 40 * STEPS

FOUND = "doc_id long, spans array<struct<start:int,kind:int,stop:int>>, tested array<struct<start:int,stop:int,size:int,step:int>>"


def _tail(z: float) -> float:
    """The chance of a standard normal value above z."""
    return 0.5 * math.erfc(z / math.sqrt(2))


def chance_if_ordinary(s: str) -> float:
    """The chance that ordinary text of this length looks as random as `s`; 1 for patterned strings and
    for strings of digits alone or of no known encoding."""
    s = s.rstrip("=")
    found = next(((a, excess) for a, excess in ENCODINGS if not set(s) - set(a)), None)
    n = len(s)
    if found is None or n < 16 or s.isdigit():
        return 1.0
    alphabet, excess = found
    value = np.asarray([alphabet.index(c) for c in s])
    size = len(alphabet)
    chi = size / n * float((np.bincount(value, minlength=size) ** 2).sum()) - n
    centre, spread = size - 1 + excess * n, 2 * (size - 1 + 2 * excess * n)
    high = value >= size / 2
    ones = int(high.sum())
    expected = 1 + 2 * ones * (n - ones) / n
    variance = (expected - 1) * (expected - 2) / (n - 1)
    runs = 1 + int((high[1:] != high[:-1]).sum())
    runs_chance = 2 * _tail(abs(runs - expected) / math.sqrt(variance)) if variance > 0 else 0.0
    off = value - value.mean()
    serial = float((off[1:] * off[:-1]).sum() / max((off * off).sum(), 1e-9))
    serial_chance = 2 * _tail(abs(serial + 1 / n) * math.sqrt(n))
    if min(runs_chance, serial_chance) < PATTERNED:
        return 1.0
    return _tail((centre - chi) / math.sqrt(spread))


def candidates(s: str, at: int = 0, joints: tuple[re.Pattern, ...] = JOINTS) -> list[tuple[int, int, float]]:
    """(start, stop, chance to be ordinary) of `s`, which starts at `at`, or of its parts between joints where these
    look clearly more random. A key whose own characters include joints so stays whole."""
    best = [(at, at + len(s), chance_if_ordinary(s))]
    for i, joint in enumerate(joints):
        cuts = [(0, 0), *(m.span() for m in joint.finditer(s)), (len(s), len(s))]
        parts = [(a, b) for (_, a), (b, _) in zip(cuts, cuts[1:]) if KEY_CHARS <= b - a < len(s)]
        found = [c for a, b in parts for c in candidates(s[a:b], at + a, joints[i + 1 :])]
        if found and CLEARER * min(c[2] for c in found) < min(c[2] for c in best):
            best = found
    return best


def known_forms(raw: bytes, text: str) -> list[tuple[int, int, int]]:
    """(start, kind, stop) of every known form, leftmost and non-overlapping per kind, in code points."""
    out = []
    small = raw.lower()
    if any(w in small for w in ASSIGN_WORDS):
        out += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_CHARS]
    if b"AKIA" in raw:
        out += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= ACCESS_CHARS]
    if b"x" * 16 in raw.translate(HEX_MARK):
        out += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(out)


def find_secrets(docs: DataFrame, false_share: float = FALSE_SHARE, over: Callable = map_texts) -> DataFrame:
    """(doc_id, spans) of every whole text: spans are (start, kind, stop), sorted, in code points, end
    exclusive; kind is a place in KINDS.

    Null text is empty and has no spans; repeated rows each get their own result. Texts are read once; the
    second step reads the stored findings and one histogram, of a fixed size, of all tested strings. With `over=map_rows` the rows come along.
    """

    def run(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("stop", pa.int32())]))
        test = pa.list_(pa.struct([(n, pa.int32()) for n in ("start", "stop", "size", "step")]))
        for block in blocks:
            spans, tested = [], []
            for raw, text in zip(block.raw(), block.texts.to_pylist()):
                spans.append([{"start": a, "kind": k, "stop": b} for a, k, b in known_forms(raw, text or "")])
                tested.append([])
                if b"x" * KEY_CHARS in raw.translate(KEY_MARK):
                    for start, stop, chance in (c for m in KEY.finditer(text) if len(m[0]) >= KEY_CHARS for c in candidates(m[0], m.start())):
                        step = int(min(LAST_STEP, -STEPS * math.log10(max(chance, 1e-300))))
                        tested[-1].append({"start": start, "stop": stop, "size": (stop - start).bit_length(), "step": step})
            yield pa.RecordBatch.from_arrays(
                [block.ids.cast(pa.int64()), pa.array(spans, span), pa.array(tested, test)], ["doc_id", "spans", "tested"]
            )

    found = Scratch(docs, "secrets").store(over(docs, run, FOUND))
    counts = found.select(F.explode("tested").alias("t")).groupBy("t.size", "t.step").count().collect()  # sizes x steps rows
    least = thresholds([tuple(r) for r in counts], false_share)
    chosen = F.filter("tested", _reaches(least))
    drawn = F.transform(chosen, lambda t: F.struct(t["start"].alias("start"), F.lit(3).alias("kind"), t["stop"].alias("stop")))
    return found.withColumn("spans", F.array_sort(F.concat("spans", drawn))).drop("tested")


def _reaches(least: dict[int, int]) -> Callable[[Column], Column]:
    def test(t: Column) -> Column:
        out = F.lit(False)
        for size, step in least.items():
            out = out | ((t["size"] == size) & (t["step"] >= step))
        return out

    return test


def thresholds(counts: list[tuple[int, int, int]], false_share: float) -> dict[int, int]:
    """Per length class, the lowest histogram step that keeps the expected share of ordinary strings among the
    reported ones at `false_share` (the step-up rule of Benjamini and Hochberg). Classes without one are absent."""
    out: dict[int, int] = {}
    for size in {c[0] for c in counts}:
        steps = sorted((s, n) for z, s, n in counts if z == size)
        total = sum(n for _, n in steps)
        above = 0
        for step, n in reversed(steps):
            above += n
            if total * 10 ** (-step / STEPS) <= false_share * above:
                out[size] = step
    return out


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span, overlapping ones merged, replaced by `mark`."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    step = lambda a, s: F.struct(
        F.when(s["start"] >= a["at"], F.concat(a["out"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.lit(mark))).otherwise(a["out"]).alias("out"),
        F.greatest(a["at"], s["stop"]).alias("at"),
    )
    return F.when(F.size(spans) == 0, text).otherwise(
        F.aggregate(spans, start, step, lambda a: F.concat(a["out"], F.substring(text, a["at"] + 1, F.length(text))))
    )
