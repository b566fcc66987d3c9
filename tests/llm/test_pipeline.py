"""Every stage of the corpus pipeline on small odd tables."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {
    "en": "the of and that with this from which there would their about other people could",
    "de": "der und nicht eine auch werden durch noch zwischen schon wieder über können müssen",
}


def prose(lang: str, words: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS[lang].split(), k=words))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, prose(lang, 80, i), lang, "web") for i, lang in enumerate(["en", "de"] * 20)]
    copy = rows[0][1]
    rows += [rows[0], rows[0], (None, copy, "en", "web"), (None, prose("en", 80, 900), None, "web"), (1, prose("de", 80, 901), None, None)]
    # The long text opens in another language than most of it is written in.
    rows += [(100, None, "en", "web"), (101, "", None, "web"), (102, "12 34 !", "de", "web"), (103, prose("en", 60, 5) + " " + prose("de", 50_000, 6), None, "web")]
    # The key is made up for this test.
    rows += [(104, prose("en", 90, 7) + " password = hunter2hunter2", "de", "web")]
    return spark.createDataFrame([(*row, len(row[1] or "")) for row in rows], COLUMNS).repartition(4)


def test_language_stage(spark, docs):
    found = corpus_pipeline.language_stage(spark, docs, "").collect()
    assert len(found) == docs.count() - 3
    assert {row.doc_id: row.lang for row in found if row.doc_id and row.doc_id > 99} == {103: "de", 104: "en"}
    unlabelled = docs.selectExpr("doc_id", "text", "cast(null as string) as lang", "source", "n_chars")
    kept = corpus_pipeline.language_stage(spark, unlabelled, "").collect()
    assert len(kept) == docs.count() - 3 and {row.lang for row in kept} == {None}


def test_near_duplicate_stage_keeps_one_of_each_group(spark, docs):
    found = corpus_pipeline.near_duplicate_stage(spark, docs, "").collect()
    texts = [row.text or "" for row in found]
    assert len(texts) == len(set(texts))
    assert set(texts) | {""} == {row.text or "" for row in docs.collect()} | {""}


def test_secret_stage(spark, docs):
    before = {row.text: row for row in docs.collect()}
    found = corpus_pipeline.secret_stage(spark, docs, "").collect()
    assert len(found) == docs.count()
    changed = [row for row in found if row.text not in before]
    assert [row.doc_id for row in changed] == [104]
    assert "hunter2" not in changed[0].text and changed[0].n_chars == len(changed[0].text)


def test_all_stages_take_empty_tables(spark, docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.filter("false"), "").count() == 0


def test_packing_stage_packs_every_document(spark, docs):
    pieces = corpus_pipeline.packing_stage(spark, docs, "").collect()
    assert sum(row.start == 0 for row in pieces) == docs.count()
    used: dict[int, int] = {}
    for row in sorted(pieces, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == used.get(row.sequence_id, 0)
        used[row.sequence_id] = row.offset + row.length
    assert max(used.values()) <= 2048
