"""Rows that are unusual but allowed: shared and missing ids, names of languages, marks on letters, clashing columns.

All rows are made up for the test."""

import numpy as np

import corpus_pipeline
from pixelmill.llm import decontaminate, language, vector_join


def test_vectors_with_shared_or_missing_ids(spark):
    a, b, c = [1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 1.0]
    rows = [(1, a), (1, b), (2, b), (3, b), (None, a), (None, c), (None, [0.99, 0.02, 0.0]), (None, None)]
    found = vector_join.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    got = sorted(((r.vec_id, r.n_links, r.component_id) for r in found), key=str)
    # The third vector stands alone without an id; the two rows of id 1 belong to different components.
    assert got == sorted([(1, 2, 1), (1, 2, 1), (2, 2, 1), (3, 2, 1), (None, 2, 1), (None, 0, None), (None, 2, 1), (None, 0, None)], key=str)


def test_language_names_hold_any_sign(spark):
    texts = {"en": "the house of the tall man is near the river", "EN": "das haus des grossen mannes steht am fluss",
             "a`b.c": "la maison du grand homme est proche du fleuve"}
    rows = [(i, k, t) for k, t in texts.items() for i in range(5)]
    filters = language.learn_languages(spark.createDataFrame(rows, "doc_id long, lang string, text string"))
    assert [lang for lang, _ in filters.predict(list(texts.values()))] == list(texts)


def test_marks_belong_to_words():
    hashes, _ = decontaminate.word_hashes(["हिन्दी भाषा", "café ́ !️ x"])
    assert len(hashes) == 4 and len(np.unique(hashes)) == 4


def test_stages_keep_other_columns_and_ordinary_documents(spark, tmp_path):
    item = "which of these seven rivers flows through the largest number of old cities"
    spark.createDataFrame([(1, "Yes"), (2, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    names = ["doc_id", "text", "lang", "n_chars", "row", "Language", "leaks", "key", "_row"]
    texts = ["yes the house of the tall man is near the river", f"the question is {item} and more", "he said yes to the old man in the house"]
    docs = spark.createDataFrame([(i, t, "en", len(t), "a", "b", "c", "d", i) for i, t in enumerate(texts)], names)
    for stage, kept in ((corpus_pipeline.keep_known_languages, [0, 1, 2]), (corpus_pipeline.keep_one_of_near_duplicates, [0, 1, 2]),
                        (corpus_pipeline.drop_benchmark_leaks, [0, 2])):
        out = stage(spark, docs, str(tmp_path))
        rows = sorted(map(tuple, out.collect()))
        assert out.columns == names and rows == [tuple(r) for r in docs.collect() if r.doc_id in kept]
