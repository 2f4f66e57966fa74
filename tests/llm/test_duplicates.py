"""Near duplicates against a comparison of every pair, and components against a plain search."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash

from corpus import ODD, documents  # the fixture is found by its name
from motionlens.llm import simhash
from motionlens.llm.components import components
from motionlens.llm.stages import Scratch


def plain_components(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


def test_fingerprint_takes_the_majority_of_shingle_bits():
    text = "One two  THREE\nfour five"
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in ("one two three", "two three four", "three four five")]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 1.5)
    assert simhash.fingerprint(text.encode()) == want
    assert simhash.fingerprint(b"Only two") == xxhash.xxh64_intdigest(b"only two", 42)
    assert simhash.fingerprint(b" \t\n") == 0


@pytest.mark.parametrize("max_bits,hot", [(2, 20_000), (2, 5), (3, 5), (0, 20_000)])
def test_links_connect_what_all_pairs_connect(spark, max_bits, hot):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 64, 12, dtype=np.uint64)
    near = [int(c) ^ sum(1 << int(b) for b in rng.integers(0, 64, rng.integers(0, 5))) for c in centres for _ in range(60)]
    prints = np.unique(np.asarray(near, np.uint64))
    signed = prints.view(np.int64).tolist()
    df = spark.createDataFrame([(x,) for x in signed], "fingerprint long")
    found = components(simhash.links(df, max_bits, hot), Scratch(df, "test"))
    got = {r.node: r.root for r in found.collect()}
    pairs = [(signed[i], signed[j]) for i in range(len(prints)) for j in range(i) if (int(prints[i]) ^ int(prints[j])).bit_count() <= max_bits]
    want = plain_components(signed, pairs)
    assert {n: got.get(n, n) for n in signed} == want


def test_components_of_a_chain_a_star_and_noise(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (100, 101), (101, 100)]
    df = spark.createDataFrame(links, "a long, b long")
    got = {r.node: r.root for r in components(df, Scratch(df, "test")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}}


def test_odd_rows_and_copies(documents):
    text = " ".join(f"w{i}" for i in range(3000))
    rows = ODD + [(20, text), (21, text.upper()), (23, "something else entirely")]
    got = [(r.doc_id, r.component_id) for r in simhash.near_duplicates(documents(rows)).collect()]
    assert len(got) == len(rows)
    found = dict(got)
    assert found[1] == found[2] == found[3] == 1  # no words: fingerprint 0
    assert found[20] == found[21] == 20 and found[23] == 23 and found[None] is None
    assert simhash.near_duplicates(documents([])).count() == 0
