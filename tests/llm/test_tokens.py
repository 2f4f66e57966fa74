"""Token ids, packing and the compressed archive, against the tokenizer itself."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

from corpus import ODD, documents  # the fixture is found by its name
from motionlens.llm import grammar, packing
from motionlens.llm.tokens import WordEncoder, vocabulary_path


def plain_ids(text):
    return Tokenizer.from_file(vocabulary_path()).encode(text or "", add_special_tokens=False).ids


def test_remembered_words_have_the_tokenizers_ids():
    texts = ["The THE the, the. It's  don't. A1b2 (x)", "a\x00b \x00", "x<|endoftext|>y, <|ENDOFTEXT|>", "noẃ ́a Éİ ßΣς ﬁ", "", None, "tab\there there"]
    encoder = WordEncoder(vocabulary_path())
    for _ in range(2):
        assert [np.frombuffer(b, "<u4").tolist() for b in encoder.encode(texts)] == [plain_ids(t) for t in texts]


def test_pieces_are_powers_of_two_and_cover_each_document_once(spark, documents):
    rows = packing.pack(documents(ODD)).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert all(r.length & (r.length - 1) == 0 and r.length <= 4096 and r.offset == 0 and len(r.ids) == 4 * r.length for r in rows)
    assert len({r.length for r in rows}) == len({r.sequence_id & 15 for r in rows})
    for doc_id, text in {k: v for k, v in ODD}.items():
        want = [*plain_ids(text), 2]
        found = sorted((r.start, r.sequence_id, r.ids) for r in rows if r.doc_id == doc_id)
        copies = sum(k == doc_id for k, _ in ODD)
        assert {r.doc_tokens for r in rows if r.doc_id == doc_id} == {len(want)}
        got = [np.frombuffer(ids, "<u4").tolist() for _, _, ids in found[::copies]]
        assert sum(got, []) == want
        assert len(found) == copies * len(packing.piece_lengths(len(want)))


def test_empty_table_packs_to_nothing(documents):
    assert packing.pack(documents([])).count() == 0


def test_archive_round_trip(spark, documents, tmp_path):
    grammar.write_archive(documents(ODD), f"file://{tmp_path}/archive")
    got = grammar.read_archive(spark, f"file://{tmp_path}/archive").orderBy("start").collect()
    order = sorted(ODD, key=lambda r: (r[0] is not None, r[0]))
    assert [r.doc_id for r in got] == [k for k, _ in order]
    start = 0
    for r, (_, text) in zip(got, order):
        want = [*plain_ids(text), 2]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (start, len(want), want)
        start += len(want)


def test_grammar_shortens_repetition_and_finds_any_token():
    rng = np.random.default_rng(1)
    phrases = [rng.integers(0, 50_000, n) for n in (2, 3, 5, 8)]
    docs = [np.concatenate([phrases[i] for i in rng.integers(0, 4, 200)]) for _ in range(50)]
    flat, ends = np.concatenate(docs).astype("<u4"), np.cumsum([len(d) for d in docs])
    symbols, rules, at = grammar.compress(flat, ends)
    assert len(symbols) < len(flat) / 3
    shard = grammar.Shard(symbols.astype("<u4").tobytes(), rules.tobytes(), grammar.rule_lengths(rules).tobytes())
    starts = [0, *at[:-1]]
    for d, a, b in zip(docs, starts, at):
        assert np.array_equal(shard.tokens(a, b), d)
        assert np.array_equal(shard.token_range(a, b, 17, 40), d[17:57])
