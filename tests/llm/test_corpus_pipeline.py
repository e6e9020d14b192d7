import os

import numpy as np

import corpus_pipeline


def test_every_stage_takes_effect(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    result = corpus_pipeline.run(spark, tables)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    assert 0 < result.count() < docs.count()
    assert result.columns == ["doc_id", "n_tokens", "token_ids"]


def test_stages_keep_the_columns_of_documents(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.dtypes == docs.dtypes
        assert kept.count() <= docs.count()


def test_repeated_text_that_cuts_characters(spark):
    """Made-up texts whose repeated run begins and ends inside a two-byte character."""
    common = "".join(chr(97 + (i * i + i // 7) % 26) for i in range(150))
    docs = spark.createDataFrame([(1, f"first \u00e9{common}\u00e9", "en", "s", 158), (2, f"other \u00c9{common}\u00e8", "en", "s", 158)], "doc_id long, text string, lang string, source string, n_chars long")
    rows = {r.doc_id: r for r in corpus_pipeline.new_text(spark, docs, "").collect()}
    assert rows[1].text == f"first \u00e9{common}\u00e9"
    assert rows[2].text.startswith("other ") and common not in rows[2].text and rows[2].n_chars == len(rows[2].text)


def words(seed, count=60):
    random = np.random.default_rng(seed)
    return " ".join("".join(map(chr, random.integers(97, 123, 6))) for _ in range(count))


DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int, kept string"


def documents(spark, tmp_path, rows):
    """Made-up documents as a stage gets them: read from Parquet, with columns that stages use themselves."""
    path = f"{tmp_path}/docs"
    spark.createDataFrame([(i, t, "en", "s", len(t or ""), "x") for i, t in rows], DOCUMENTS).write.parquet(path)
    return spark.read.parquet(path)


def test_rows_with_missing_and_repeated_ids(spark, tmp_path):
    leak, story = words(1, 80), words(2)
    rows = [(None, story), (None, words(3)), (5, words(4)), (5, words(5)), (5, words(5)), (8, story), (9, words(6) + " " + leak), (None, words(7) + " " + leak), (10, ""), (11, None)]
    docs = documents(spark, tmp_path, rows)
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = lambda stage: sorted(((r.doc_id, r.text) for r in stage(spark, docs, str(tmp_path)).collect()), key=str)
    one_each = [row for i, row in enumerate(rows) if i not in (4, 5, 9)]
    assert found(corpus_pipeline.one_of_each_group) == sorted(one_each, key=str)
    assert found(corpus_pipeline.without_benchmark) == sorted([row for row in rows if leak not in (row[1] or "")], key=str)
    texts = found(corpus_pipeline.new_text)
    assert (None, story) in texts and (8, story) not in texts and len(texts) == 8
    assert sum(leak in (text or "") for _, text in texts) == 1


def test_empty_table(spark, tmp_path):
    docs = documents(spark, tmp_path, [])
    spark.createDataFrame([(1, words(1))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        assert stage(spark, docs, str(tmp_path)).collect() == []
