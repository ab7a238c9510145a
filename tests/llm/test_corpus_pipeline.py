"""The corpus pipeline on small and odd rows.  All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
LETTERS = {"xa": "aeiourstln", "xb": "ôêûâîkvzgp"}


def prose(lang: str, seed: int, lines: int = 6) -> str:
    """Lines of words from the fixed vocabulary of an invented language."""
    known, rng = random.Random(lang), random.Random(seed)
    words = ["".join(known.choice(LETTERS[lang]) for _ in range(known.randint(2, 8)))
             for _ in range(300)]
    return "\n".join(" ".join(rng.choice(words) for _ in range(15)) for _ in range(lines))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, prose("xa", 900, 2)), (2, None), (None, "")],
                          "item_id long, text string").write.parquet(f"{out}/benchmark.parquet")
    rows = [(i, prose("xa" if i % 2 else "xb", i), "xa" if i % 2 else "xb", "web", 0)
            for i in range(40)]
    rows += [(100, rows[3][1], None, None, None),                                  # exact copy
             (101, rows[4][1].replace("\n", " "), "xb", "web", 1),                 # near copy
             (102, prose("xa", 50) + "\n" + prose("xa", 900, 2), "xa", "web", 1),  # benchmark text
             (103, None, "xa", "web", None), (104, "", None, "web", 0),
             (105, "12 !? 34", "xa", None, 8), (106, "同じ 文字 列 " * 50, None, "web", 1),
             (107, prose("xb", 60, 3_000), "xb", "web", 1)]                        # very long
    rows.append(rows[5])                                                           # repeated row
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{out}/documents.parquet")
    return out


def test_clean_documents_stay_and_planted_ones_go(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == [*range(40), 107]
    assert all(r.n_tokens == len(r.piece_ids) > 0 for r in rows)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_rows_further_columns_and_empty_tables(spark, folder, name, stage):
    odd = [(None, None, None, None, None), (None, "no number", None, None, None), (1, None, None, None, 3),
           (2, "", "xa", "", 0), (2, "", "xa", "", 0), (3, "a\n\n a", None, "s", -1), (3, "b", "xb", "s", 1)]
    odd += [(i, prose("xa", i), "xa", "s", 1) for i in range(10, 50)]
    docs = spark.createDataFrame(odd, SCHEMA)
    for column in ("lines_cut", "lang_pred", "component_id", "simhash", "decoded", "item_id", "others"):
        docs = docs.selectExpr("*", f"'kept' AS {column}")
    for rows in (docs, docs.limit(0)):
        kept = stage(spark, rows, folder)
        ids = {r.doc_id for r in kept.select("doc_id").collect()}
        assert kept.count() <= rows.count() and (ids >= set(range(10, 50)) or rows is not docs)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert kept.columns == docs.columns
            assert all(r.lines_cut == r.lang_pred == r.component_id == r.others == "kept"
                       for r in kept.collect())


def test_a_copy_with_blank_lines_goes(spark, folder):
    text = prose("xa", 70).replace("\n", "\n\n")
    docs = spark.createDataFrame([(1, text, "xa", "web", 1), (2, text, "xa", "web", 1)], SCHEMA)
    kept = corpus_pipeline.cut_repeated_lines(spark, docs, folder).collect()
    assert [r.doc_id for r in kept] == [1]
