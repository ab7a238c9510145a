"""Aligned tokens against a plain loop over both tokenizers' tokens."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer, decoders

from cinelake.llm.alignment import token_links


def by_brute_force(rows):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    printable = [c for c in range(256) if chr(c).isprintable() and c not in (0x20, 0xA0, 0xAD)]
    others = [c for c in range(256) if c not in printable]

    def first_bytes(i):
        return bytes(ord(c) if ord(c) < 256 else others[ord(c) - 256] for c in first.id_to_token(i))

    def second_bytes(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    def ends(ids, spell):
        at, found = 0, {}
        for n, i in enumerate(ids):
            at += len(spell(i))
            found[at] = n
        return found

    aligned = []
    for doc_id, text in rows:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        if not text or not b"".join(map(first_bytes, a)) == b"".join(map(second_bytes, b)) == (" " + text).encode():
            aligned.append((doc_id, 0, 0, [], ""))
            continue
        ends_a, ends_b = ends(a, first_bytes), ends(b, second_bytes)
        links, groups, i, j = [], [], 0, 0
        for end in sorted(ends_a.keys() & ends_b.keys()):
            k, m = ends_a[end] + 1, ends_b[end] + 1
            links.append((a[k - 1], b[m - 1]))
            groups.append(",".join(map(str, a[i:k])) + "|" + ",".join(map(str, b[j:m])))
            i, j = k, m
        aligned.append((doc_id, len(a), len(b), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    counts = Counter(x for *_, links, _ in aligned for x in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return sorted((i, a, b, len(links), len(links), sum(counts[x] == most[x[1]] for x in links),
                   sum(counts[x] for x in links), sha) for i, a, b, links, sha in aligned)


def test_links_equal_brute_force(spark, sf001):
    rows = [(i, t) for i, t in enumerate([
        None, "", " ", "a", "Hello world, hello World!", "two  spaces \n\n\tand lines\r\n", "<|endoftext|> and </s>",
        "▁ is not a space", "naïve café 北京 🙂 é  x", "ﬁ", "\x00 zero", "x" * 5000, "1234567890 " * 300,
        "Hello world, hello World!"])]
    rows += [(3, "a repeated id"), (100, " led by a space"), (101, None)]
    rows += [(1000 + r.doc_id, r.text) for r in
             spark.read.parquet(f"{sf001}/documents.parquet").limit(60).collect()]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, pairs string, n_a int")
    assert sorted(map(tuple, token_links(df.repartition(3)).collect())) == by_brute_force(rows)


def test_no_documents(spark):
    assert token_links(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    assert [tuple(r) for r in token_links(spark.createDataFrame([(1, None)], "doc_id long, text string")).collect()] \
        == [(1, 0, 0, 0, 0, 0, 0, "")]
