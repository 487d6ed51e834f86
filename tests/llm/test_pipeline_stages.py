"""Every stage of the corpus pipeline on odd rows: nulls, empty texts, copies and clashing column names."""

import pytest

import corpus_pipeline

ENGLISH = "the weather in the north was mild and the people of the town walked along the river every single evening "
GERMAN = "das Wetter im Norden war mild und die Leute der Stadt gingen jeden Abend lange am Ufer des Flusses entlang "
CLASHING = ["lang_pred", "lang_accepted", "lang_guess", "epochs", "size", "key", "col", "class_id", "keep_id", "text_sha256", "document"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, " + ", ".join(f"{c} string" for c in CLASHING)


def documents(spark, rows):
    return spark.createDataFrame([(*r, None, *CLASHING) for r in rows], SCHEMA)


@pytest.fixture
def tables(spark, tmp_path):
    spark.createDataFrame([(1, 1, 0), (2, 0, None), (None, None, 1)], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    return str(tmp_path)


ROWS = [
    (1, ENGLISH, "en", "web"), (2, ENGLISH, "en", None), (3, GERMAN, "de", "web"), (3, GERMAN, "de", "web"),
    (4, None, None, None), (5, "", "en", "web"), (6, "12 34 !", None, "books"), (7, ENGLISH * 2000, "en", "books"),
]
KEPT = {
    "language": {1, 2, 3, 7},
    "exact copies": {2, 3, 5, 6, 7},  # a null text equals an empty one
    "near copies": {1, 3, 4, 5, 6},  # the long text has 20 shingles, 16 of them those of the short one: 0.8
}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_keeps_columns_and_handles_odd_rows(spark, tables, name, stage):
    docs = documents(spark, ROWS)
    kept = stage(spark, docs, tables)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert all(r[c] == c for r in rows for c in CLASHING)
    if name in KEPT:
        assert {r.doc_id for r in rows} == KEPT[name]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_of_no_documents_is_empty(spark, tables, name, stage):
    assert stage(spark, documents(spark, []), tables).count() == 0


def test_packing_places_every_row(spark, tables):
    assert corpus_pipeline.packed_batches(spark, documents(spark, ROWS), tables).count() == len(ROWS)
