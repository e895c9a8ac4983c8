"""Stages of the corpus pipeline, on small rows made up for the tests."""

import os
import random
from collections import Counter

import corpus_pipeline
from moodmill.llm.queries import document_batches
from moodmill.session import work_dir

WORDS = ["bade", "ferin", "gondus", "kile", "lusa", "mon", "pila", "rond", "sile", "tuser"]


def prose(seed: int, n: int = 60) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def folder_of(spark, texts, labels):
    path = work_dir(spark, "test-folder")
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def test_good_documents_stay_without_labels_of_their_own(spark):
    texts = [prose(k) + "." if k < 60 else prose(k).replace(" ", "### ") for k in range(120)]
    # Most labels are of documents that the folder does not hold.
    labels = [(k, int(k < 60)) for k in range(120)] + [(k, k % 2) for k in range(1000, 21000)]
    new = spark.createDataFrame([(500, prose(500) + "."), (501, prose(501).replace(" ", "### "))], "doc_id long, text string")
    kept = corpus_pipeline.keep_good(spark, new, folder_of(spark, texts, labels)).collect()
    assert [r["doc_id"] for r in kept] == [500]


def test_all_documents_stay_if_nothing_can_be_learned(spark):
    texts = [prose(k) for k in range(4)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for labels in ([], [(k, 0) for k in range(4)], [(90, 0), (91, 1)]):
        assert corpus_pipeline.keep_good(spark, docs, folder_of(spark, texts, labels)).count() == 4


def test_batches_are_formed_by_token_counts(spark):
    import sentencepiece
    pieces = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [prose(1, 5), prose(2, 9000), "", None]
    folder = folder_of(spark, texts, [])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for batches in (document_batches(spark, folder), corpus_pipeline.form_batches(spark, docs, folder)):
        got = Counter()
        for row in batches.collect():
            got[row["doc_id"]] += row["length"]
        assert got == {k: len(pieces.encode(text or "")) for k, text in enumerate(texts)}


def test_the_whole_pipeline_keeps_the_right_documents(spark):
    """Made-up documents with null and repeated ids, copies, a benchmark item, a credential and columns with taken names."""
    good = [prose(k) + "." for k in range(60)]
    bad = [prose(k).replace(" ", "### ") for k in range(60, 120)]
    item = " ".join(f"item{k}" for k in range(30))
    secret = prose(300) + ". token = " + "a1B2" * 6
    texts = good + bad + [good[0], good[1].replace("bade", "Bade"), f"{prose(200)} {item} {prose(201)}.", secret]
    ids = list(range(len(texts)))
    rows = [(k, t, "s", len(t), 7, "x") for k, t in zip(ids, texts)] + [(None, prose(400) + ".", "s", 1, 7, "x")] * 2
    path = work_dir(spark, "test-folder")
    schema = "doc_id long, text string, source string, n_chars long, `row number` int, spans string"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, int(k < 60)) for k in range(120)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")

    docs = spark.read.parquet(f"{path}/documents.parquet")
    for k, (name, apply) in enumerate(corpus_pipeline.STAGES[:-1]):
        out = apply(spark, docs, path)
        assert out.dtypes == docs.dtypes
        docs = corpus_pipeline.stage(out, f"test-{k}")
    kept = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert docs.count() == 62 and set(kept) == {*range(60), ids[-1], None}
    assert kept[ids[-1]].endswith("<secret>") and "a1B2" not in kept[ids[-1]]
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, path).select("doc_id").collect()} == set(kept)

    empty = work_dir(spark, "test-folder")
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{path}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
