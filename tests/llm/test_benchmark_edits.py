"""Benchmark passages after edits of all kinds, and texts that repeat themselves."""

from __future__ import annotations

import random

from cinelake.llm.decontaminate import EDIT_RATE, MIN_CHARS, PassageIndex, drop_contaminated

LETTERS = "abcdefghijklmnopqrstuvwxyz"


def text(rng: random.Random, size: int) -> str:
    """Made-up letters of exactly ``size`` characters, with no space at either end."""
    return "".join(" " if n % 7 == 6 and n < size - 1 else rng.choice(LETTERS) for n in range(size))


def edited(rng: random.Random, passage: str, edits: int, kind: str) -> str:
    out = list(passage)
    for at in sorted(rng.sample(range(len(out)), edits), reverse=True):
        if kind == "insert":
            out.insert(at, rng.choice(LETTERS))
        elif kind == "delete":
            del out[at]
        else:
            out[at] = rng.choice(LETTERS)
    return "".join(out)


def test_letters_replaced_inserted_or_deleted():
    rng = random.Random(5)
    for size, edits in ((45, 3), (70, 5), (150, 12)):
        items = [text(rng, size) for _ in range(40)]
        index = PassageIndex(items, MIN_CHARS, EDIT_RATE)
        for kind in ("replace", "insert", "delete"):
            docs = [f"{text(rng, 200)} {edited(rng, item, edits, kind)} {text(rng, 200)}" for item in items]
            found = {(i, j) for i, j, *_ in index.find(docs)}
            assert {(i, i) for i in range(40)} == found, (size, kind)


def test_texts_that_repeat_themselves():
    rng = random.Random(6)
    item = text(rng, 150)
    index = PassageIndex(["0" * 200, item], MIN_CHARS, EDIT_RATE)
    rows = index.find(["0" * 100_000 + " " + item])
    assert {j for _, j, *_ in rows} == {0, 1}
    covered = sum(last - first + 1 for _, j, first, last, _ in rows if j == 0)
    assert covered > 99_000


def test_texts_decide_and_not_ids(spark):
    rng = random.Random(7)
    item, clean = text(rng, 120), text(rng, 300)
    docs = spark.createDataFrame([(None, item), (1, clean), (1, f"x {item}"), (None, clean), (2, None), (2, "")],
                                 "doc_id long, text string")
    kept = drop_contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert sorted(map(str, kept)) == sorted(map(str, docs.filter("text IS NULL OR NOT contains(text, '%s')" % item).collect()))
