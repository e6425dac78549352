"""The corpus pipeline and each of its stages on small tables with odd rows."""

import os

import pytest

import corpus_pipeline

# Made-up texts. Columns that the stages might use themselves carry other data.
PLAIN = "The {} keeper wrote down how many boats came home before the storm and how many stayed at sea that night."
COLUMNS = "doc_id long, text string, kept_id string, doc_copies string, copies string, code string, label int"


def odd_rows():
    texts = [PLAIN.format(w) for w in ("harbour", "harbour", "lighthouse")]
    texts += [None, "", "  \n", "x", "boats " * 30_000, "password=hunter22 " + PLAIN.format("other")]
    texts += [PLAIN.format("third") + " IMG_20190512_143022 2021-03-04T12-30-00Z 550e8400-e29b-41d4-a716-446655440000"]
    rows = [(i, t, "clash", None, "clash", "clash", i) for i, t in enumerate(texts)]
    return rows + [rows[2], (None, texts[0], None, None, None, None, None), (None,) * 7]


@pytest.fixture(scope="module", params=[odd_rows(), []], ids=["odd", "empty"])
def tables(request, spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(request.param, COLUMNS).write.parquet(os.path.join(path, "documents.parquet"))
    spark.createDataFrame([(i, i % 2, 0) for i in range(6)], "doc_id long, quality int, toxic int").write.parquet(
        os.path.join(path, "labels.parquet"))
    return path


def run_stage(spark, stage, tables):
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    kept = stage(spark, docs, tables)
    assert kept.columns == docs.columns
    rows, all_rows = kept.collect(), docs.collect()
    assert all(r in all_rows for r in rows)
    return rows, all_rows


def test_quality_stage_returns_whole_rows(spark, tables):
    run_stage(spark, corpus_pipeline.drop_poor_quality, tables)


def test_exact_stage_keeps_one_row_of_each_text(spark, tables):
    rows, all_rows = run_stage(spark, corpus_pipeline.drop_exact_duplicates, tables)
    best = {}
    for r in all_rows:
        text = r.text or ""
        best[text] = max(best.get(text, -1), -1 if r.doc_id is None else r.doc_id)
    assert sorted((r.text or "", r.doc_id) for r in rows) == sorted(best.items())


def test_near_stage_keeps_one_row_of_each_group(spark, tables):
    rows, all_rows = run_stage(spark, corpus_pipeline.drop_near_duplicates, tables)
    ids = [r.doc_id for r in rows]
    assert len(ids) == len(set(ids)) and None not in ids
    if all_rows:
        assert {0, 2, 3} <= set(ids) and not {1, 4, 5} & set(ids)


def test_dedup_stages_tell_texts_with_the_same_id_apart(spark):
    # Made-up texts; near copies differ in one word of many.
    p, q, r, s = (" ".join(f"{w}{i * i % 97}" for i in range(300)) for w in "pqrs")
    rows = [(None, p)] * 2 + [(None, q)] * 2 + [(None, r), (None, s), (None, s + " end"), (7, p + " end"), (7, q + " end"), (7, ""), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    exact = [(x.doc_id, x.text or "") for x in corpus_pipeline.drop_exact_duplicates(spark, docs, "").collect()]
    assert sorted(exact, key=repr) == sorted({(i, t or "") for i, t in rows}, key=repr)
    near = [(x.doc_id, (x.text or "-")[0]) for x in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(near, key=repr) == [(7, "-"), (7, "p"), (7, "q"), (None, "r"), (None, "s")]


def test_secret_stage_drops_only_rows_with_secrets(spark, tables):
    rows, all_rows = run_stage(spark, corpus_pipeline.drop_secrets, tables)
    assert sorted(map(repr, rows)) == sorted(repr(r) for r in all_rows if "password" not in (r.text or ""))


def test_pipeline_packs_what_remains(spark, tables):
    packed = corpus_pipeline.run(spark, tables)
    assert packed.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    starts = [r.doc_id for r in packed.where("piece = 0").collect()]
    assert len(starts) == len(set(starts)) and 8 not in starts
