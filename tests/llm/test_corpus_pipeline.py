"""Each stage of the corpus pipeline on small tables with odd rows."""

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
NUMBERS = "one two three four five six seven eight nine ten eleven twelve".split()


def table(spark, rows):
    """Documents from (doc_id, text), with a column that some operator could use as its own name."""
    rows = [(k, text, "en", None if k == 3 else "site", None) for k, text in rows]
    return spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'other' AS row", "0 AS key", "1 AS component_id")


def said(docs):
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    items = [("a", " ".join(NUMBERS)), ("b", "Short item"), ("c", None), (None, "")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_language(spark, small_documents):
    docs = spark.read.parquet(small_documents)
    odd = spark.createDataFrame([(-1, None, "en", None, None), (-2, "", None, None, 0), (-3, "12 + 3", "en", "x", 6)], SCHEMA)
    kept = pipeline.identified_language(spark, docs.select(*pipeline.COLUMNS).union(odd), "")
    assert kept.columns == pipeline.COLUMNS
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert not ids & {-1, -2, -3}
    labelled = docs.where("text IS NOT NULL AND lang IS NOT NULL").count()
    assert len(ids) >= 0.95 * labelled


def test_boilerplate_stays_away_but_documents_do_not(spark):
    rows = [(k, f"menu\npage {k}") for k in range(10)] + [(10, "menu"), (11, None), (None, "menu"), (12, "")]
    kept = pipeline.without_boilerplate(spark, table(spark, rows), "")
    wanted = [(k, "menu\npage 3" if k == 3 else f"page {k}") for k in range(10)] + [(10, ""), (11, None), (None, ""), (12, "")]
    assert said(kept) == sorted(wanted, key=str)
    assert {r.doc_id: r.n_chars for r in kept.collect()}[1] == len("page 1")


def test_one_of_each_group_of_copies_stays(spark):
    long = " ".join(f"word{k}" for k in range(3000))
    rows = [(5, long), (4, long + " end"), (None, long), (7, "a b c"), (7, "a b c"), (7, "quite another text here")]
    rows += [(None, "has no id at all"), (8, None), (9, ""), (10, " \n")]
    kept = pipeline.without_near_duplicates(spark, table(spark, rows), "")
    wanted = [(4, long + " end"), (7, "a b c"), (7, "quite another text here"), (None, "has no id at all"), (8, None)]
    assert said(kept) == sorted(wanted, key=str)


def test_leaks_go(spark, folder):
    leak = "so: " + ", ".join(NUMBERS[1:11]).upper()
    clean = [(1, " ".join(NUMBERS[:9])), (2, "short, other item"), (2, None), (None, "nothing"), (4, "")]
    rows = [(2, leak), (None, leak), (6, "a short item."), *clean]
    assert said(pipeline.without_benchmark_leaks(spark, table(spark, rows), folder)) == sorted(clean, key=str)


def test_all_stages(spark, folder, small_documents):
    docs = spark.read.parquet(small_documents)
    docs.write.parquet(f"{folder}/documents.parquet")
    found = pipeline.run(spark, folder).collect()
    assert 0 < len(found) <= docs.count()
    assert all(len(r.ids) == r.n_ids for r in found)


def test_empty_tables(spark, folder):
    none = table(spark, [(1, "")]).limit(0)
    for _, stage in pipeline.STAGES:
        assert stage(spark, none, folder).collect() == []
