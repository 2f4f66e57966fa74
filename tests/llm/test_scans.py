"""Licence notices and secrets. All credentials here are made up for the test."""

from __future__ import annotations

import random
import string

from corpus import ODD, documents  # the fixture is found by its name
from motionlens.llm import licences, secrets
from motionlens.llm.text import map_rows

from pyspark.sql import functions as F


def test_notices_word_for_word_and_with_edits():
    n, found = licences.notices("Under the MIT  License, mit-license mit license.".encode())
    assert n == 8 and [(x[0], x[1], x[3]) for x in found] == [("mit", 2, 0), ("mit", 4, 0), ("mit", 6, 0)]
    assert [(x[0], x[1], x[3]) for x in licences.notices(b"the Apach Licence, v2")[1]] == []
    assert [(x[0], x[1], x[3]) for x in licences.notices(b"the Apache Licence, v2")[1]] == [("apache", 1, 1)]
    assert [(x[0], x[1], x[3]) for x in licences.notices(b"GNU Genral Public Licence")[1]] == [("gpl", 0, 2)]
    assert licences.notices(b"permit license; mitt licenses; cc bye")[1] == []
    assert [x[0] for x in licences.notices(b"BSD license")[1]] == ["bsd"]


def test_every_near_spelling_keeps_a_piece():
    rng = random.Random(2)
    for phrase in licences.BASE.values():
        edits = len(phrase) // licences.CHARS_PER_EDIT
        for _ in range(200 if edits else 0):
            word = list(phrase)
            for _ in range(edits):
                i = rng.choice([i for i, c in enumerate(word) if c != " "])
                word[i : i + 1] = rng.choice(["", "q", word[i] + "q"])
            text = f" x {''.join(word)} y "
            if "".join(word) != phrase and not "".join(word).startswith(" ") and "  " not in text:
                assert licences.near_places(text, phrase, edits), text


def test_notices_of_odd_rows(documents):
    rows = {r.doc_id: r for r in licences.find_notices(documents(ODD)).collect()}
    assert rows[1].n_words == 0 and rows[6].n_words == 120_000 and all(not r.notices for r in rows.values())
    assert licences.find_notices(documents([])).count() == 0


def test_known_forms_and_their_limits():
    text = "é Token: 'abcdefghijkl' password=short AKIA" + "Q" * 14 + " AKIA" + "Q" * 13 + " " + "ab12" * 4 + " " + "ab12" * 3
    spans = secrets.known_forms(text.encode(), text)
    assert [(secrets.KINDS[k], text[a:b]) for a, k, b in spans] == [("assign", "Token: 'abcdefghijkl"), ("access", "AKIA" + "Q" * 14), ("hex", "ab12" * 4)]


def test_random_strings_stand_out_from_words_and_patterns(documents):
    rng = random.Random(4)
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=40)) for _ in range(50)]
    words = ["".join(rng.choices(["tion", "ment", "er", "an", "the", "in"], k=12)) for _ in range(500)]
    patterns = ["abcdefghijklmnopqrstuvwxyzABCDEFGHIJ", "XYZ987" * 6, "aB3" * 12]
    rows = [(i, f"see {w} here") for i, w in enumerate(words + patterns + keys)] + [(-1, None), (-2, "")]
    got = {r.doc_id: r.spans for r in secrets.find_secrets(documents(rows)).collect()}
    ordinary = range(len(words) + len(patterns))
    assert not any(got[i] for i in (*ordinary, -1, -2))
    found = [i for i in range(len(ordinary), len(rows) - 2) if got[i]]
    assert len(found) >= 47 and all((got[i][0].start, got[i][0].stop) == (4, 44) for i in found)


def test_random_strings_are_found_behind_names_and_in_paths(documents):
    rng = random.Random(8)
    key = lambda more="": "".join(rng.choices(string.ascii_letters + string.digits + more, k=40))
    around = [
        ("private_key=", ""), ("AWS_SECRET_KEY=", ""), ("https://host/file?sig=", "&v=1"), ("sig=", "== end"),
        ("/srv/my_app/", ""), ("/srv/some-app/", "/last_part"), ("home/of/the/service/" * 6, ""),
    ]
    rows, want = [], {}
    for i in range(40 * len(around)):
        before, after = around[i % len(around)]
        k = key("+/" if before.endswith("=") else "")
        rows.append((i, f"é {before}{k}{after}"))
        want[i] = (2 + len(before), 42 + len(before) + 2 * after.startswith("=="))
    words = ["_".join(rng.choices(["some", "name", "of/a", "path", "v1", "x=y", "Main"], k=12)) for _ in range(500)]
    rows += [(1000 + i, w) for i, w in enumerate(words)]
    got = {r.doc_id: [(s.start, s.stop) for s in r.spans if s.kind == 3] for r in secrets.find_secrets(documents(rows)).collect()}
    for form in range(len(around)):
        ids = range(form, len(want), len(around))
        assert sum(got[i] == [want[i]] for i in ids) >= 0.9 * len(ids), around[form]
    assert not any(got[1000 + i] for i in range(len(words)))


def test_redaction_merges_overlaps_and_keeps_the_row(documents):
    text = "a secret = 0123456789abcdef0123 end"
    found = secrets.find_secrets(documents([(1, text), (2, None), (3, "clean")]), over=map_rows).select("row.*", "spans")
    got = {r.doc_id: (r.clean, r.score) for r in found.withColumn("clean", secrets.redacted(F.col("text"), F.col("spans"))).collect()}
    assert got == {1: ("a [secret] end", "x"), 2: (None, "x"), 3: ("clean", "x")}
