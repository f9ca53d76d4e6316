import corpus_pipeline
import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, copies int, covered string"


@pytest.fixture
def folder(spark, data_dir, scratch_dir):
    """Real documents with a few invented odd rows, and columns whose names the stages use themselves."""
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").selectExpr("*", "1 AS copies", "'c' AS covered")
    odd = [(9000, None, "en", None, None, None, None), (9001, "", None, "s", 0, 1, "c"), (9002, "One more line of words.", None, None, 23, 1, None)]
    docs.unionByName(spark.createDataFrame(odd, DOCS)).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.read.parquet(f"{data_dir}/sf0.001/labels.parquet").write.parquet(f"{scratch_dir}/labels.parquet")
    return scratch_dir


def test_stages_hand_documents_on(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] >= counts[3] > 0
    assert docs.groupBy("doc_id").count().agg({"count": "max"}).first()[0] == 2


def test_run_encodes_the_mix(spark, folder):
    rows = corpus_pipeline.run(spark, folder)
    assert rows.columns == ["doc_id", "n_pieces", "pieces", "restored"]
    assert rows.count() > 100 and rows.where("not restored").count() == 0


def test_no_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, folder)
        assert result.count() == 0
