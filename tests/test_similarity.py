"""Near-duplicate overviews agree with an all-pairs Jaccard computation."""

from __future__ import annotations

import re

from cinelake import jobs
from cinelake.plans.similarity import near_duplicate_pairs

WORD = re.compile(r"[^\W\d_]+", re.UNICODE)


def _shingles(text):
    words = [w.lower() for w in WORD.findall(text)]
    return {" ".join(words[i:i + 3]) for i in range(len(words) - 2)} if len(words) >= 5 else None


def _all_pairs(films):
    sets = [(i, _shingles(t)) for i, t in films if t is not None]
    sets = [(i, s) for i, s in sets if s]
    out = {}
    for x in range(len(sets)):
        for y in range(x + 1, len(sets)):
            (a, sa), (b, sb) = sets[x], sets[y]
            j = len(sa & sb) / len(sa | sb)
            out[(min(a, b), max(a, b))] = j
    return out


def test_reports_every_close_pair_and_no_distant_one(spark, sf001):
    silver = jobs.silver_of(spark, sf001)
    films = [(r.id, r.overview) for r in silver.select("id", "overview").collect()]
    truth = _all_pairs(films)
    got = {(r.id_a, r.id_b): r.jaccard for r in near_duplicate_pairs(silver).collect()}
    for pair, j in truth.items():
        if j >= 0.9:
            assert pair in got
    for pair, j in got.items():
        assert truth[pair] >= 0.7 and abs(truth[pair] - j) < 1e-12


def test_made_up_near_copies_are_found(spark):
    # Made-up overviews: two exact copies, one near copy, and unrelated text.
    base = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))
    base = re.sub(r"\d", "", base)
    near = base.replace("wordab", "wordzz", 1)
    rows = [(1, base), (2, base), (3, near), (4, "completely different text about nothing"),
            (5, None), (6, "too short")]
    silver = spark.createDataFrame(rows, "id bigint, overview string")
    got = {(r.id_a, r.id_b) for r in near_duplicate_pairs(silver).collect()}
    truth = {p for p, j in _all_pairs(rows).items() if j >= 0.9}
    assert truth <= got
    assert (1, 2) in got


def _letter_words(text):
    import unicodedata

    out, cur = [], []
    for ch in text:
        if unicodedata.category(ch).startswith("L"):
            cur.append(ch)
        elif cur:
            out.append("".join(cur))
            cur = []
    if cur:
        out.append("".join(cur))
    return [w.lower() for w in out]


def test_top_words_by_brute_force(spark, odd):
    silver = jobs.silver_of(spark, odd)
    counts, films = {}, {}
    for r in silver.select("id", "overview").collect():
        if r.overview is None:
            continue
        ws = _letter_words(r.overview)
        for w in ws:
            counts[w] = counts.get(w, 0) + 1
        for w in set(ws):
            films[w] = films.get(w, 0) + 1
    want = sorted(counts, key=lambda w: (-counts[w], w.encode("utf-8")))[:100]
    got = jobs.overview_top_words(spark, odd).collect()
    assert [r.word for r in got] == want
    assert all(r["count"] == counts[r.word] and r.films == films[r.word] for r in got)
