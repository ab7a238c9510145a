"""The steps of the language model's network equal their plain definitions."""

from __future__ import annotations

import numpy as np

from cinelake.llm import scoring


def test_rows_of_equal_words_are_added_up():
    rng = np.random.default_rng(3)
    numbers, rows = rng.integers(0, 40, 90).astype(np.int32), rng.normal(size=(90, 8)).astype(np.float32)
    want = np.zeros((40, 8))
    np.add.at(want, numbers, rows)
    sums, found = scoring.sums_of_equal(numbers, rows)
    assert found.tolist() == sorted(set(numbers.tolist()))
    np.testing.assert_allclose(sums, want[found], rtol=1e-4, atol=1e-5)


def test_chances_of_all_words_sum_to_one():
    network = scoring.WindowNetwork(scoring.BASE ** 2)
    network.learn(np.array([0, 0, 3, 40, 7, 40, 0, 0], np.int32))
    chances = [network.log_chances(np.array([5, 9, word, 2, 40], np.int32))[0] for word in range(scoring.BASE ** 2)]
    assert abs(np.exp(chances).sum() - 1) < 1e-4
