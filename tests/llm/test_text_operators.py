"""Corpus operators on small rows, against plain versions, round trips and odd rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import io
import random
import zlib
from itertools import combinations

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from cinelake.llm import decontaminate, fingerprints, language, lines, pages, scoring, simhash
from cinelake.llm.batches import tokenizer_file
from cinelake.llm.pieces import encode_pieces
from cinelake.llm.token_counts import TokenCounter, TokenTree, apply_edits, with_token_trees
from cinelake.llm.token_files import (
    TokenFileReader,
    TokenFileWriter,
    read_token_files,
    write_token_files,
)

ODD = [None, "", " ", "\n\n", "a", "the the  the", "x" * 5000, " " * 40 + "end", "Été 🎉 \x01 <s>",
       "同じ 文字", "Don't stop, U.S. 12.5%", "tab\tand\r\nline", "the the  the"]


def frame(spark, texts, **more):
    """Documents numbered from 0, with further columns of one value each."""
    schema = "doc_id long, text string" + "".join(f", {name} string" for name in more)
    return spark.createDataFrame([(i, t, *more.values()) for i, t in enumerate(texts)], schema)


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioustrnl") for _ in range(rng.randint(2, 8)))
                    for _ in range(n))


def test_piece_ids_equal_the_library_and_clashing_columns_are_replaced(spark):
    model = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = [*ODD, *(words(i, 60) for i in range(20))]
    rows = encode_pieces(frame(spark, texts, decoded="old", extra="kept"), model).collect()
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "")
        assert (row.piece_ids, row.decoded, row.extra) == (ids, library.decode(ids), "kept")
    assert encode_pieces(frame(spark, []), model).count() == 0


def test_simhash_groups_equal_all_pairs(spark):
    base = words(1, 200)
    texts = [*ODD, *[base] * 5, *(base + f" {i}" for i in range(40)), *(words(i, 50) for i in range(9))]
    marks = [simhash.simhash(t or "") for t in texts]
    label = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (marks[a] ^ marks[b]).bit_count() <= 2 and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    got = {r.doc_id: r.component_id for r in simhash.simhash_groups(frame(spark, texts)).collect()}
    assert got == dict(enumerate(label))


@pytest.mark.parametrize("crowd", [0, 1000])
def test_crowded_blocks_link_the_same_groups(spark, crowd):
    rng = random.Random(5)
    codes = {0, *(1 << rng.randrange(60) | 1 << rng.randrange(60) for _ in range(60)),
             *(rng.getrandbits(63) for _ in range(20))}
    links = simhash.close_fingerprints(
        spark.createDataFrame([(c,) for c in codes], "simhash long"), crowd=crowd).collect()
    assert all((a ^ b).bit_count() <= 2 for a, b in links)
    parent = {c: c for c in codes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        parent[find(a)] = find(b)
    assert all(find(a) == find(b) for a, b in combinations(codes, 2) if (a ^ b).bit_count() <= 2)


def test_repeated_blocks_go_from_later_documents_only(spark):
    one, two, three = words(1, 12), words(2, 12), words(3, 12)
    texts = [f"{one}\n{two}\nhi", f"own text\n\n{one}\n{two}\nhi", f"{two}\n{three}\n{one}", f"hi\n{words(4, 9)}",
             None, "", f"{three}\n{three}"]
    got = {r.doc_id: r.text for r in lines.drop_repeated_lines(frame(spark, texts, lines_cut="x")).collect()}
    assert got == {0: texts[0], 1: "own text\n", 2: three, 3: texts[3], 4: None, 5: "", 6: ""}


def test_every_occurrence_of_a_short_line_goes_from_a_copy(spark):
    text = "\n".join([words(1, 12), *["so it"] * 9, words(2, 12), *["so it", "and on"] * 3])
    got = lines.drop_repeated_lines(frame(spark, [text, words(3, 9), text, "so it\n" + words(4, 9)])).collect()
    assert {r.doc_id: r.text for r in got} == {0: text, 1: words(3, 9), 2: "", 3: "so it\n" + words(4, 9)}


def test_short_lines_of_different_documents_make_no_block(spark):
    texts = [f"{words(1, 9)}\none two three", f"four five six\n{words(2, 9)}",
             f"{words(3, 9)}\none two three\nfour five six", f"{words(4, 9)}\none two three\nfour five six"]
    got = {r.doc_id: r.text for r in lines.drop_repeated_lines(frame(spark, texts)).collect()}
    assert got == {**dict(enumerate(texts[:3])), 3: words(4, 9)}


@pytest.mark.parametrize("most", [1, 1 << 28])
def test_common_series_are_longest(monkeypatch, most):
    monkeypatch.setattr(lines, "GAP_BITS", most)
    rng = random.Random(6)
    for _ in range(60):
        a, b = ([rng.randrange(3) for _ in range(rng.randrange(1, 14))] for _ in "ab")
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        series, rest = lines.common_series(a, b), iter(b)
        assert len(series) == best[-1][-1] and all(a[i] in rest for i in series)


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = language.document_languages(spark, sf001).filter("held_out").join(docs, "doc_id")
    assert found.filter("lang_pred = lang").count() > 0.95 * found.count()
    samples = {"a": "abab abba baab", "b": "cdcd cddc dccd"}
    got = language.identify_languages(frame(spark, [None, "12 !", "abba", "DCCD!"]), samples).collect()
    assert [r.lang_pred for r in got] == ["und", "und", "a", "b"]
    tiny = {"long": words(1, 3_000), "tiny": "b"}
    assert language.identify_languages(frame(spark, [words(1, 2_000)[-900:]]), tiny).first().lang_pred == "long"
    assert language.identify_languages(frame(spark, ["abba"]), {}).first().lang_pred == "und"


def test_benchmark_passages_are_found_with_few_edits_and_clean_texts_are_not(spark):
    items = [words(i, 25) for i in range(5)]
    bench = spark.createDataFrame([*enumerate(items), (9, None), (10, "short")],
                                  "item_id long, text string")
    changed = items[3].split()
    changed[6] = "qqq"
    texts = [f"{words(50, 80)} {items[1].upper()} {words(51, 80)}", words(52, 300), None, "",
             "pre " + " ".join(changed), items[2][:30]]
    got = {(r.doc_id, r.item_id) for r in decontaminate.benchmark_passages(frame(spark, texts), bench).collect()}
    assert got == {(0, 1), (4, 3)}
    kept = decontaminate.drop_contaminated(frame(spark, texts), bench)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 5]
    assert decontaminate.benchmark_passages(frame(spark, texts), bench.limit(0)).count() == 0


@pytest.mark.parametrize("letters", [24, 45, 61, 100, 129, 400])
def test_no_passage_within_the_edit_budget_is_lost(letters):
    rng = random.Random(letters)
    items = [words(i, 120)[:letters - 1] + "z" for i in range(40)]
    index = decontaminate.PassageIndex(items, 60, 0.1)
    for number, item in enumerate(items):
        changed = list(item)
        # Places of letters that are changed to one that no text here holds.
        for at in rng.sample([i for i, c in enumerate(item) if c != " "], int(0.1 * (letters - 1))):
            changed[at] = "q"
        text = f"{words(900 + number, 40)} {''.join(changed)} {words(800 + number, 40)}"
        assert number in {found for _, found, *_ in index.find([text])}


def test_main_text_leaves_out_page_furniture_and_shared_text(spark):
    shell = ("<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><a>Home</a></nav>"
             "<div class='ad banner'>Buy</div><div><p>Follow our site</p><p>{}</p></div>"
             "<form>mail</form><section id=comments><p>troll</p></section><footer>end</footer>")
    rows = [(i, f"https://x.example/{i}", shell.format(f"Story&nbsp;{i} &lt;b\n c")) for i in range(6)]
    rows += [(7, None, None), (8, "https://y.example/", "<article><h1>A</h1>b<br>c</article><p>no</p>")]
    got = {r.page_id: r.text for r in pages.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Story {i} <b c" for i in range(6)} | {7: "", 8: "A\n\nb c"}


def test_token_files_read_back_in_order(spark, tmp_path):
    content = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_buffer(content)
    texts = [*ODD, "<|endoftext|> ABC", *(words(i, 30) for i in range(10))]
    files = write_token_files(frame(spark, texts), f"file://{tmp_path}", content)
    start = 0
    for row in sorted(read_token_files(files).collect()):
        ids = [*library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (row.start, bytes(row.token_ids)) == (start, np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert write_token_files(frame(spark, []), f"file://{tmp_path}", content).count() == 0


def test_a_reader_unpacks_single_documents_and_notices_damage():
    sink = io.BytesIO()
    writer = TokenFileWriter(sink, frame_bytes=64)
    for i in range(12):
        writer.add(i, np.arange(i * 3, dtype=np.uint32))
    writer.finish()
    data = sink.getvalue()
    got = dict(TokenFileReader(io.BytesIO(data)).documents([2, 9]))
    assert {i: x.tolist() for i, x in got.items()} == {2: [*range(6)], 9: [*range(27)]}
    with pytest.raises(Exception):
        list(TokenFileReader(io.BytesIO(data[:12] + b"\x00\x01" + data[14:])).documents())
    assert zlib.crc32(data) == zlib.crc32(sink.getvalue())


def test_fingerprint_likeness_follows_jaccard(spark):
    a = words(1, 600).split()
    texts = [" ".join(a), " ".join(a[:300] + words(2, 300).split()), words(3, 600), "", "one two", " "]
    codes = fingerprints.minhash_codes(texts)
    sets = [{tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)} for t in texts[:3]]
    for i, j in combinations(range(3), 2):
        true = len(sets[i] & sets[j]) / len(sets[i] | sets[j])
        assert abs(fingerprints.likenesses([codes[i]], [codes[j]])[0] - true) < 0.12
    assert codes[3] == codes[5] == b""
    assert fingerprints.likenesses([codes[0], b"", b"", None], [codes[0], b"", codes[4], b""]).tolist() == [1, 1, 0, 1]
    got = fingerprints.with_fingerprints(frame(spark, texts, mark="x"), {"text": "mark"}).collect()
    assert [bytes(r.mark) for r in got] == codes


def test_token_counts_follow_edits(spark):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    counter, rng = TokenCounter(ranks), random.Random(3)
    for text in [*(t or "" for t in ODD), *(words(i, 200) for i in range(10))]:
        tree = TokenTree.of_leaves(*(counter.leaves(text) if text else ([0], [0])))
        for _ in range(8):
            at, cut, new = rng.randrange(len(text) + 3), rng.choice([0, 1, 9, 400]), rng.choice(["", " ", "x y", "\n 's"])
            text, _ = tree.edit(text, at, cut, new, counter)
            assert tree.tokens[1] == len(counter.encoding.encode_ordinary(text))
    docs = spark.createDataFrame([(1, "one two", [(0, 3, "three")]), (2, None, None), (3, None, [(5, 1, "x")])],
                                 "doc_id long, text string, edits array<struct<at long, length long, text string>>")
    got = {r.doc_id: (r.text, r.token_tree.tokens[1]) for r in apply_edits(with_token_trees(docs, ranks), ranks).collect()}
    assert got == {1: ("three two", 2), 2: (None, 0), 3: ("x", 1)}


def test_natural_order_scores_above_shuffled_words(spark):
    rng = random.Random(4)
    texts = ["the cat sat on the mat and the dog ran to the door " * 20 for _ in range(60)]
    docs = frame(spark, [*texts, *(f"the {w} sat" for w in ("carts", "darts", "parts"))])
    vocabulary = scoring.learn_vocabulary(docs)
    assert set(vocabulary.words) == set(texts[0].split())
    weights = scoring.train_network(docs.union(frame(spark, texts)), vocabulary)
    mixed = texts[0].split()
    rng.shuffle(mixed)
    odd = scoring.score_documents(
        frame(spark, [texts[0], " ".join(mixed), None, " ", "the tarts sat", "the qxzvk sat"]), vocabulary, weights)
    odd = sorted(odd.collect())
    assert odd[0].mean_log_likelihood > odd[1].mean_log_likelihood
    assert [(r.n_words, r.log_likelihood, r.mean_log_likelihood) for r in odd[2:4]] == [(0, 0, None)] * 2
    # Words that the corpus lacks are told apart by how they are spelled.
    assert odd[4].log_likelihood > odd[5].log_likelihood + 5


def test_chances_of_all_words_add_up_to_one():
    network = scoring.WindowNetwork(700)
    windows = np.zeros((16 ** 3, 5), np.int32)
    windows[:, 2] = np.arange(16 ** 3)
    # Numbers beyond the vocabulary have a share, too, until the network has learnt that none occur.
    likely = [np.exp(network.log_chances(w)[0]) for w in windows[:700]]
    assert 0 < sum(likely) <= 1
    before = sum(likely)
    for _ in range(30):
        network.learn(np.resize(np.arange(2, 700, dtype=np.int32), 5000))
    assert before < sum(np.exp(network.log_chances(w)[0]) for w in windows[:700]) <= 1 + 1e-5
