"""The jobs' digests against plain loops over small tables. Texts, credentials and notices are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from motionlens.llm import queries

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
FORMS = [
    (r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 1, 12),
    (r"AKIA[A-Z0-9]+", 0, 18),
    (r"[0-9a-f]+", 0, 16),
]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def starts(text, phrase):
    w, p = words(text), phrase.split()
    return [i for i in range(len(w) - len(p) + 1) if w[i : i + len(p)] == p]


def table(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")


def test_licence_digests(spark, tmp_path):
    rng = random.Random(3)
    parts = ["GNU General", "public license", "Apache", "LICENSE", "cc", "BY", "-", "MIT", "café", "\n", "license", "gnu general public license;", "x7"]
    rows = [(i, " ".join(rng.choices(parts, k=rng.randint(0, 60)))) for i in range(120)] + [(500, None), (501, "mit license " * 30_000)]
    table(spark, tmp_path, "documents", rows, "doc_id long, text string")
    got = {r.doc_id: r for r in queries.licence_notices(spark, str(tmp_path)).collect()}
    for i, text in rows:
        found = [(at, label) for phrase, label in PHRASES.items() for at in starts(text, phrase)] if i != 501 else [(2 * n, "mit") for n in range(30_000)]
        places, r = [at for at, _ in found], got[i]
        assert (r.n_words, r.n_base) == (len(words(text)), len(found))
        assert (r.first_word, r.last_word) == ((min(places), max(places)) if places else (None, None))
        assert r.base_labels == ",".join(sorted({x for _, x in found})) and {*filter(None, r.base_labels.split(","))} <= set(r.labels.split(","))
        assert 0 <= r.score <= 1


def test_secret_digests(spark, tmp_path):
    rng = random.Random(5)
    parts = ["Token", "api_key", "apikey", '"', "'", " ", ":", "=", "AKIA", "QWERTY7890", "0123abcd", "deadbeef", "é", "secret", "hello", "\n", "_x.y/"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 40)))) for i in range(300)] + [(500, None)]
    table(spark, tmp_path, "documents", rows, "doc_id long, text string")
    got = {r.doc_id: r for r in queries.secret_spans(spark, str(tmp_path)).collect()}
    for i, text in rows:
        found = []
        for kind, (pattern, group, least) in enumerate(FORMS):
            found += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
        listed = [f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(found)]
        assert (got[i].n_assign, got[i].n_access, got[i].n_hex) == tuple(sum(k == kind for _, k, _ in found) for kind in range(3))
        assert got[i].base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(got[i].spans.split(",")) | {""}


def test_contamination_digests(spark, tmp_path):
    rng = random.Random(7)
    pick = lambda n: " ".join(rng.choices(["aa", "b", "Cc", "d1", "é"], k=n))
    items = [(f"i{n}", pick(rng.choice([3, 13, 20]))) for n in range(12)] + [("none", " - "), ("null", None)]
    rows = [(i, f"{pick(rng.randint(0, 80))}, {rng.choice(items)[1]} {pick(30)}") for i in range(60)] + [(500, None), (501, "")]
    table(spark, tmp_path, "benchmark", items, "item_id string, text string")
    table(spark, tmp_path, "documents", rows, "doc_id long, text string")
    got = {r.doc_id: r for r in queries.contaminated_documents(spark, str(tmp_path)).collect()}
    for i, text in rows:
        w, hit, names = words(text), set(), set()
        for name, item in items:
            x = words(item)
            size = min(13, len(x))
            windows = {tuple(x[a : a + size]) for a in range(len(x) - size + 1)} if x else set()
            for a in range(len(w) - size + 1):
                if tuple(w[a : a + size]) in windows:
                    hit |= set(range(a, a + size))
                    names.add(name)
        want = (len(w), len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(w))
        assert tuple(got[i])[1:6] == want
