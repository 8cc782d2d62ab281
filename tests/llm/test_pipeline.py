"""The corpus pipeline on a small made-up corpus."""

import random

import corpus_pipeline

DOCS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def write_corpus(spark, folder, texts, labels, items):
    rows = [(i, t, "en", "made-up", len(t or "")) for i, t in texts]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id BIGINT, quality INT, toxic INT").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id BIGINT, text STRING").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_keeps_clean_documents(spark, tmp_path):
    # Invented words; "grumbo" marks the toxic texts. The address is made up.
    pick = random.Random(1)
    word = lambda: "".join(pick.choice("aeioulmnrst") for _ in range(5))
    text = lambda n=60: " ".join(word() for _ in range(n))
    item = "When does the train leave if Anna walks 12 km to the old station and then waits for 3 hours there?"
    texts = [(i, text() + (" you grumbo grumbo " + word() if i % 5 == 0 else "")) for i in range(300)]
    clean = text()
    texts += [(400, clean), (401, clean.upper()), (402, text(20) + ". " + item + " " + text(20)),
              (403, text() + " a.b@mail.example.org"), (404, None), (405, "")]
    write_corpus(spark, tmp_path, texts, [(i, 1, int(i % 5 == 0)) for i in range(250)], [(1, item)])
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == {i for i in range(300) if i % 5} | {400, 403, 404}
    assert "[EMAIL]" in found[403].decoded.replace(" ", "") and found[400].decoded == clean
    assert found[404].decoded == ""


def test_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
