"""Copies under repeated or missing ids, shared lines against a plain search, and many edits.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random

import pytest

from cinelake.llm.batches import tokenizer_file
from cinelake.llm.lines import drop_repeated_lines
from cinelake.llm.simhash import drop_near_duplicates
from cinelake.llm.token_counts import LEAF_CHARS, TokenCounter, TokenTree
from tests.llm.test_text_operators import frame, words


def test_texts_and_not_ids_decide_which_near_copy_stays(spark):
    story, other, third, fourth = (words(seed, 200) for seed in range(4))
    rows = [(1, story, "a"), (1, other, "b"), (2, other, "c"), (3, story, "d"), (3, third, "e"), (3, third, "e"),
            (None, story, "f"), (None, fourth, "g"), (None, fourth, "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, simhash string")
    got = drop_near_duplicates(docs)
    assert got.columns == docs.columns
    assert {tuple(r) for r in got.collect()} == {rows[0], rows[1], rows[4], rows[7]}
    assert got.count() == 4
    assert drop_near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_lines_left_are_those_that_no_earlier_document_holds(spark, seed):
    rng = random.Random(seed)
    # With five words in every line, each shared line is a block of its own.
    stock = [words(i, 5) for i in range(40)]
    texts = ["\n".join(rng.choices(stock, k=rng.randrange(12))) for _ in range(30)]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        found = text.split("\n") if text else []
        expected[i] = [line for line in found if line not in seen]
        seen.update(found)
    got = {r.doc_id: [x for x in r.text.split("\n") if x] for r in drop_repeated_lines(frame(spark, texts)).collect()}
    assert got == expected


@pytest.mark.parametrize("place", [lambda n, rng: n, lambda n, rng: 0, lambda n, rng: rng.randrange(n + 1)])
def test_an_edit_encodes_its_surroundings_only_also_after_thousands(place):
    counter, rng, text = TokenCounter(tokenizer_file("byte_bpe_50k.tiktoken")), random.Random(5), "start"
    tree = TokenTree.of_leaves(*counter.leaves(text))
    for i in range(4000):
        text, encoded = tree.edit(text, place(len(text), rng), i % 7 == 0, f" {words(i, 3)}", counter)
        assert encoded <= 6 * LEAF_CHARS
    assert tree.tokens[1] == len(counter.encoding.encode_ordinary(text))
    text, _ = tree.edit(text, 10, len(text) - 20, "", counter)
    assert (tree.chars[1], tree.tokens[1]) == (len(text), len(counter.encoding.encode_ordinary(text)))
