"""The stages of the corpus pipeline on small made-up documents."""

import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from vinlake.session import new_work_dir

CORE_COUNT = "spark.sql.files.minPartitionNum"  # what the splits of a scan are sized by


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies])
def test_copies_go_when_the_input_is_split_anew(spark, stage):
    texts = [f"text number {i % 20} says {i % 20} things about {i % 20} others" for i in range(60)]
    path = new_work_dir(spark, "split-test")
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows.repartition(12).write.parquet(path)
    try:
        spark.conf.set(CORE_COUNT, "12")
        kept = stage(spark, spark.read.parquet(path), "")
        spark.conf.set(CORE_COUNT, "1")
        found = [r["text"] for r in kept.collect()]
    finally:
        spark.conf.unset(CORE_COUNT)
    assert sorted(found) == sorted(set(texts))


def test_languages_stage(spark):
    english = [f"the weather on day {i} was fine and the people went out to the river" for i in range(20)]
    greek = "Η γρήγορη αλεπού πηδάει πάνω από το τεμπέλικο σκυλί"
    schema = "doc_id long, text string, lang string"
    texts = [*english, greek, "12 34", None]
    kept = lambda labels: {
        r["text"] for r in corpus_pipeline.keep_languages(spark, spark.createDataFrame(list(zip(range(23), texts, labels, strict=True)), schema), "").collect()
    }
    assert kept(["en"] * 20 + [None] * 3) == set(english)
    assert kept([None] * 23) == {*english, greek}


def made_up_words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


CLASHING = "doc_id long, text string, lang string, n_chars long, score double, kept boolean, removed string, lang_pred string, row_key string"


def test_stages_keep_the_columns_of_documents(spark):
    """Columns named like those of an operator come out as they went in."""
    rng = random.Random(3)
    passage = made_up_words(rng, 60)
    texts = [made_up_words(rng, 80) for _ in range(6)]
    texts += [texts[0], texts[1] + " more", made_up_words(rng, 30) + " " + passage, passage + " " + made_up_words(rng, 30), None]
    rows = [(i, t, "xx", len(t or ""), i / 2, i % 2 == 0, f"r{i}", f"l{i}", f"k{i}") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, CLASHING)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").checkpoint()
        assert docs.columns == [c.split()[0] for c in CLASHING.split(", ")], name
    found = {r["doc_id"]: r for r in docs.collect()}
    assert set(found) == {0, 1, 2, 3, 4, 5, 8, 9}
    for i, r in found.items():
        assert tuple(r)[4:] == rows[i][4:]
        assert r["n_chars"] == len(r["text"])
        assert r["text"] == texts[i] if i < 8 else passage not in r["text"] and len(r["text"]) > 150


def test_run_packs_the_tokens_of_kept_documents(spark):
    rng = random.Random(4)
    texts = [made_up_words(rng, 700) for _ in range(9)]
    folder = new_work_dir(spark, "pipeline-test")
    rows = [(i, t, "xx", len(t)) for i, t in enumerate([*texts, *texts[:3]])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    pieces = corpus_pipeline.run(spark, folder).toPandas()
    tokenizer = Tokenizer.from_file(corpus_pipeline.tokenizer_file("word_bpe_49k.json"))
    expected = {i: len(tokenizer.encode(t, add_special_tokens=False).ids) + 1 for i, t in enumerate(texts)}
    assert pieces.groupby("doc_id")["length"].sum().to_dict() == expected
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(sequence["offset"]) == [0, *sequence["length"].cumsum()[:-1]] and sequence["length"].sum() <= 2048
