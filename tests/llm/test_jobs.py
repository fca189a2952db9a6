"""The jobs and the pipeline over whole tables, the odd ones with nulls and repeated keys included."""

from __future__ import annotations

import inspect

import corpus_pipeline
import pytest

from signalyard.llm import jobs

JOBS = [name for name, job in inspect.getmembers(jobs, inspect.isfunction)
        if job.__module__ == jobs.__name__ and list(inspect.signature(job).parameters) == ["spark", "root"]]


@pytest.mark.parametrize("name", JOBS)
def test_jobs_run_on_odd_tables(spark, odd, name):
    result = getattr(jobs, name)(spark, odd)
    assert len(set(result.columns)) == len(result.columns)
    assert result.count() > 0


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_stages_keep_the_columns_of_documents(spark, scale, request):
    root = request.getfixturevalue(scale)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, rows = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.columns == columns, name
        docs = docs.checkpoint()
        if name != "mixing sources":
            assert rows * 0.5 < docs.count() <= rows
    assert corpus_pipeline.STAGES[-1][1](spark, docs, root).count() > 0


def test_stages_judge_each_text_of_missing_and_repeated_ids(spark):
    # Made-up texts: two that share an id, two without one, one row repeated in full, one without letters.
    words = {"en": "the river was quiet and they walked home with the children after the rain",
             "de": "der fluss war ruhig und sie gingen nach dem regen mit den kindern nach hause"}
    rows = [(i, f"{text} {i} {i + 1} {i + 2}", lang) for i in range(10, 60) for lang, text in words.items()]
    odd = [(1, "they walked to the old mill and sat near the water", "en"),
           (1, "sie gingen zur alten muehle und sassen dann am wasser", "de"),
           (None, "the children found a small boat under the bridge", "en"),
           (None, "1234 5678", "en"), (2, "a letter came for the teacher and nobody opened it", "en"),
           (2, "a letter came for the teacher and nobody opened it", "en")]
    docs = spark.createDataFrame([(*row, "a.example", len(row[1]), "kept") for row in rows + odd],
                                 "doc_id long, text string, lang string, source string, n_chars long, language string")
    known = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert known.columns == docs.columns
    found = sorted((r.doc_id or 0, r.lang, r.language) for r in known.where("doc_id is null or doc_id < 10").collect())
    assert found == [(0, "en", "kept"), (1, "de", "kept"), (1, "en", "kept"), (2, "en", "kept"), (2, "en", "kept")]
    single = corpus_pipeline.drop_near_copies(spark, known, "")
    assert single.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in single.where("doc_id is null or doc_id < 10").collect()) == [0, 1, 1, 2]


def test_web_pages_decide_the_language_of_short_texts(spark, scratch):
    # Made-up pages: only they tell the language of "12 ok".
    texts = {"en": "the cat and the dog with that hat", "de": "der hund und die katze mit dem hut"}
    rows = [(2 * i + k, text, lang) for i in range(40) for k, (lang, text) in enumerate(texts.items())]
    rows += [(90, "12 ok", None), (91, "12 ok", None)]
    docs = spark.createDataFrame([(*row, "web", len(row[1])) for row in rows],
                                 "doc_id long, text string, lang string, source string, n_chars int")
    pages = [(i, f"https://{lang}.example.{lang}/{i}", f'<html lang="{lang}">')
             for i, lang in ((i, ("en", "de")[i % 2]) for i, _, _ in rows)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    known = corpus_pipeline.keep_known_languages(spark, docs, scratch)
    assert {r.doc_id: r.lang for r in known.where("doc_id >= 90").collect()} == {90: "en", 91: "de"}


def test_copies_with_short_lines_leave_the_documents(spark):
    # Made-up letters: the second repeats the first in full, the third shares only its short lines.
    letter = "Dear all,\n\nthe meeting moves to Thursday at nine\n\t\nBest\nAnn"
    other = "Dear all,\n\nnobody has seen the keys of the boat house\n\t\nBest\nBen"
    docs = spark.createDataFrame([(1, letter, len(letter)), (2, letter, len(letter)), (3, other, len(other))],
                                 "doc_id long, text string, n_chars int")
    got = {r.doc_id: r.text for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert got == {1: letter, 3: "\nnobody has seen the keys of the boat house\n\t\nBen"}


def test_pipeline_returns_batches(spark, sf0001):
    assert {"doc_id", "batch", "slot"} <= set(corpus_pipeline.run(spark, sf0001).columns)
