"""Every stage of the corpus pipeline on made-up documents whose extra columns clash with the stages' own."""

import random

import pytest

import corpus_pipeline
from pyspark.sql import functions as F
from threadline.llm import mixing, pieces, queries

CLASHING = ["row_key", "toxicity", "probability", "mixing_cell", "component_id", "Fingerprint"]
COLUMNS = ["doc_id", "source", "lang", "n_chars", "text", *CLASHING]
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, " + ", ".join(f"{c} string" for c in CLASHING)
WORDS = [a + b + c for a in "bdfglm" for b in ("an", "or", "il") for c in ("et", "um", "ask")]
INSULTS = ("vrukzog", "snorfwit")  # invented words that the labels mark as toxic


def document(doc_id, text, source="src1", lang="en"):
    return doc_id, source, lang, None if text is None else len(text), text, *[f"{c} of {doc_id}" for c in CLASHING]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    draw, path = random.Random(5), str(tmp_path_factory.mktemp("corpus"))
    rows, labels = [], []
    for i in range(1200):
        words, toxic = [draw.choice(WORDS) for _ in range(60)], i % 4 == 0
        if toxic:
            for _ in range(4):
                words[draw.randrange(60)] = draw.choice(INSULTS)
        rows.append(document(i, " ".join(words), draw.choice(["src0", "src1", "src2"]), draw.choice(["en", "de"])))
        labels.append((i, int(toxic)))
    rows += [document(2001, rows[1][4]), document(2002, None), document(None, "no id, write to joe@example.com"), document(2003, "")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_toxic_documents_go_and_clean_ones_stay_as_they_are(spark, docs, folder):
    found = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert found.columns == COLUMNS
    ids = [r.doc_id for r in found.collect()]
    clean = [i for i in range(1200) if i % 4]
    assert len(set(clean) & set(ids)) >= 0.99 * len(clean) and sum(i is not None and i < 1200 and i % 4 == 0 for i in ids) <= 3
    assert {2001, 2002, 2003, None} <= set(ids)
    assert found.exceptAll(docs).count() == 0


def test_one_of_two_copies_stays_with_its_columns(spark, docs, folder):
    found = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    ids = {r.doc_id for r in found.collect()}
    assert found.columns == COLUMNS and found.exceptAll(docs).count() == 0
    assert 1 in ids and 2001 not in ids and len({2002, 2003} & ids) == 1  # texts without a word are alike


def test_personal_data_is_masked_and_counted_anew(spark, docs, folder):
    found = corpus_pipeline.mask_personal_data(spark, docs, folder)
    assert found.columns == COLUMNS and found.count() == docs.count()
    row = found.where("doc_id is null").first()
    assert row.text == "no id, write to [EMAIL]" and row.n_chars == len(row.text) and row.toxicity == "toxicity of None"
    assert found.where("doc_id is not null").exceptAll(docs).count() == 0


def test_mixing_draws_whole_rows(spark, docs, folder):
    found = corpus_pipeline.balance_sources(spark, docs, folder)
    assert found.columns == COLUMNS and found.exceptAll(docs).count() == 0
    assert 0 < found.count() < docs.count()


def test_a_rare_value_cannot_empty_the_corpus(spark):
    rows = [(i, "w " * 50, "rare" if i == 0 else f"s{i % 3}", "ab"[i % 2]) for i in range(2000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    found = mixing.with_probability(table, {"source": F.col("source"), "lang": F.col("lang")}, mixing.token_count(F.col("text")),
                                    targets={"source": {"rare": 0.5}}, least=0.2).toPandas()
    assert found.probability[found.source == "rare"].item() == 1
    assert found.probability.sum() == pytest.approx(0.2 * 2000, rel=1e-6)


def test_the_whole_run_encodes_what_the_stages_leave(spark, folder):
    found = corpus_pipeline.run(spark, folder)
    ids = [r.doc_id for r in found.collect()]
    assert len(ids) > 50 and 2001 not in ids and sum(i is not None and i < 1200 and i % 4 == 0 for i in ids) <= 3
    texts = pieces.decoded(found, queries.tokenizer_path("piece_bpe_32k.model")).where("doc_id < 1200").join(
        spark.read.parquet(f"{folder}/documents.parquet").selectExpr("doc_id", "text as before"), "doc_id")
    assert texts.where("text != before").count() == 0


def test_empty_tables_come_through_every_stage(spark, docs, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
