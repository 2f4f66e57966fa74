"""The corpus pipeline: each stage's decisions on a few made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_act_on_the_others(spark, tmp_path):
    rng = random.Random(6)
    text = lambda: " ".join("".join(rng.choices(["tha", "ing", "er", "on"], k=3)) for _ in range(80))
    passage, twice = text(), text()
    rows = [(i, text()) for i in range(20)]
    rows += [(30, None), (31, "123 --- 456"), (32, twice), (33, twice), (34, f"{text()} {' '.join(passage.split()[:40])}")]
    rows += [(35, f"{text()} token = 0123456789abcdef01234567")]  # a made-up credential
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r.doc_id: r for r in docs.collect()}
    clean = set(range(20))
    assert set(kept["language"]) == clean | {32, 33, 34, 35}
    assert set(kept["near-duplicates"]) == clean | {32, 34, 35}
    assert set(kept["decontamination"]) == set(kept["secrets"]) == clean | {32, 35}
    assert kept["secrets"][35].text.endswith(" [secret]") and kept["secrets"][35].n_chars == len(kept["secrets"][35].text)
    assert all(kept["secrets"][i].text == dict(rows)[i] for i in clean)
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == clean | {32, 35}


def test_one_row_of_every_group_of_copies_stays_whatever_its_id(spark, tmp_path):
    rng = random.Random(7)
    a, b, c, d = (" ".join("".join(rng.choices(["tha", "ing", "er", "on"], k=3)) for _ in range(80)) for _ in range(4))
    rows = [(1, a), (1, a), (None, b), (None, b), (2, c), (3, c), (3, d), (None, c)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in corpus_pipeline.distinct(spark, docs, str(tmp_path)).collect()]
    assert sorted(kept, key=str) == sorted([(1, a), (None, b), (2, c), (3, d)], key=str)


def test_contaminated_rows_go_whatever_their_id(spark, tmp_path):
    rng = random.Random(9)
    passage, a, b = (" ".join("".join(rng.choices(["tha", "ing", "er", "on"], k=3)) for _ in range(80)) for _ in range(3))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(None, passage), (None, a), (1, passage), (1, b), (1, b)], "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in corpus_pipeline.uncontaminated(spark, docs, str(tmp_path)).collect()]
    assert sorted(kept, key=str) == sorted([(None, a), (1, b), (1, b)], key=str)
