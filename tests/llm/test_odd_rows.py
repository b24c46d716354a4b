"""Odd rows for every operator and pipeline stage: nulls in any column, empty and very long texts, repeated rows, empty tables, clashing column names.

All rows are made up for the tests.
"""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from covermap.llm import chat, line_dedup, mixing, ngram_join, pieces, quality, toxicity, warc

#: After the columns of documents come names that the operators use themselves.
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, n long, pos int, line string, k_id long, runs string, grade int, toxic int, topic string, tokens long, component_id long, ids string, word string"
EXTRA = ("x",) * 12
WORDS = [a + b for a in "ba ke li mo nu pra sto".split() for b in "dan fer gil hom tus vek".split()]


def prose(seed: int, words: int, line: int = 12) -> str:
    rng = random.Random(seed)
    chosen = [rng.choice(WORDS) for _ in range(words)]
    return "\n".join(" ".join(chosen[k : k + line]) for k in range(0, words, line))


def row(doc_id, text, lang="en", source="s"):
    return (doc_id, text, lang, source, None if text is None else len(text), 1, 1, "x", 1, "x", 1, 1, "x", 1, 1, "x", "x")


ODD = [
    row(None, None, None, None),
    row(None, prose(1, 60)),
    row(1, None),
    row(2, ""),
    row(3, " \n\n "),
    row(4, prose(2, 90), None, None),
    row(5, prose(3, 90)),
    row(5, prose(3, 90)),
    row(6, prose(3, 90)),
    row(7, prose(4, 60_000)),
    row(8, "a" * 300_000),
    row(9, prose(5, 80)),
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(ODD, COLUMNS)


@pytest.fixture(scope="module")
def marks(spark):
    return spark.createDataFrame([(4, 1, 0), (5, 1, 1), (5, 0, None), (None, 1, 1), (9, None, 0), (77, 0, 0)], "doc_id long, quality int, toxic int")


@pytest.fixture(scope="module")
def model():
    return pieces.PieceModel.read(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def operators(marks, model):
    grades = marks.selectExpr("doc_id", "quality AS grade")
    return {
        "mixing": mixing.mixed,
        "line dedup": line_dedup.without_repeated_lines,
        "near duplicates": ngram_join.ngram_components,
        "quality": lambda docs: quality.graded_documents(docs, grades),
        "toxicity": lambda docs: toxicity.scored_toxicity(docs, marks),
        "encoding": lambda docs: pieces.encoded_documents(docs, model),
    }


def test_each_operator_returns_a_row_for_every_odd_row(odd_docs, marks, model):
    for name, operator in operators(marks, model).items():
        found = operator(odd_docs).collect()
        assert sorted(str(r["doc_id"]) for r in found) == sorted(str(r[0]) for r in ODD), name


def test_each_operator_on_empty_tables(odd_docs, marks, model):
    for name, operator in operators(marks.limit(0), model).items():
        assert operator(odd_docs.limit(0)).collect() == [], name


def test_results_of_odd_rows(odd_docs, model):
    near = {(r["doc_id"], r["n_shingles"] > 0): r["component_id"] for r in ngram_join.ngram_components(odd_docs).collect()}
    assert near[(6, True)] == near[(5, True)] == 5 and near[(1, False)] == 1 and near[(3, False)] == 3 and near[(8, True)] == 8
    assert near[(None, True)] is None and near[(None, False)] is None
    cut = {r["doc_id"]: r["text"] for r in line_dedup.without_repeated_lines(odd_docs).where("doc_id IS NOT NULL").collect()}
    assert cut[1] is None and cut[2] == "" and cut[5] == ODD[6][1] and cut[6] == "" and cut[7] == ODD[9][1] and cut[8] == ODD[10][1]
    assert all(r["restored"] for r in pieces.encoded_documents(odd_docs, model).collect())


def test_archives_and_chats_of_empty_tables(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(pages, scratch)).collect() == []
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.read_back(chat.format_conversations(turns)).collect() == []


def test_archives_of_pages_with_nulls_and_repeated_rows(spark, scratch):
    page = "<p>text</p>" * 200
    pages = spark.createDataFrame([(None, None, None, 1), (None, "u", page, 1), (1, "u", page, 1), (1, "u", page, 1)], "page_id long, url string, html string, holder long")
    found = warc.read_archives(warc.write_archives(pages, scratch)).collect()
    assert sorted((str(r["page_id"]), r["record_type"], r["payload_bytes"]) for r in found) == [("1", "response", 2200), ("1", "response", 2200), ("None", "response", 0), ("None", "revisit", 2200)]


@pytest.fixture(scope="module")
def tables(spark, marks, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    marks.write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.mark.parametrize("stage", range(len(corpus_pipeline.STAGES)))
def test_stages_take_odd_rows_and_empty_tables(spark, odd_docs, tables, stage):
    name, function = corpus_pipeline.STAGES[stage]
    found = function(spark, odd_docs, tables)
    if stage < len(corpus_pipeline.STAGES) - 1:
        assert found.columns == odd_docs.columns, name
    assert found.count() <= len(ODD)
    assert function(spark, odd_docs.limit(0), tables).count() == 0


def test_near_duplicates_leave_one_document(spark, odd_docs, tables):
    kept = [r["doc_id"] for r in corpus_pipeline.keep_one_of_near_duplicates(spark, odd_docs, tables).collect()]
    assert 6 not in kept and {1, 2, 3, 4, 5, 7, 8, 9} <= set(kept) and kept.count(None) == 2
    assert kept.count(5) == 1


def test_documents_without_an_id_are_mixed_like_others(spark, tables):
    rows = [row(None if k % 2 else k, prose(100 + k, 30)) for k in range(200)]
    kept = corpus_pipeline.mix_sources(spark, spark.createDataFrame(rows, COLUMNS), tables).collect()
    assert 25 < sum(r["doc_id"] is None for r in kept) < 75 and 25 < sum(r["doc_id"] is not None for r in kept) < 75
    assert {r["text"] for r in kept} <= {r[1] for r in rows}


def test_copies_made_of_blank_lines_are_dropped(spark, tables):
    text = prose(1, 120).replace("\n", "\n\n")
    kept = corpus_pipeline.cut_repeated_lines(spark, spark.createDataFrame([row(1, text), row(2, "\n" + text)], COLUMNS), tables).collect()
    assert [(r["doc_id"], r["text"]) for r in kept] == [(1, text)]
