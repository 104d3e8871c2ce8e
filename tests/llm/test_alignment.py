"""Token alignment against a plain version that walks over every pair of tokens."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import pytest

from wayfarer.llm import alignment
from wayfarer.llm.alignment import align_tokenizers

pytest.importorskip("tiktoken")
FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain(texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    char = alignment._byte_of_character()
    found, strength = [], Counter()
    for text in texts:
        whole = (" " + (text or "")).encode()
        ids = [a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")]
        spelt = [[bytes(char[c] for c in a.id_to_token(i)) for i in ids[0]],
                 [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
                  for i, p in zip(ids[1], map(b.id_to_piece, ids[1]))]]
        if not text or any(b"".join(s) != whole for s in spelt):
            found.append(None)
            continue
        spans = []
        for side, words in zip(ids, spelt):
            at, out = 0, []
            for i, w in zip(side, words):
                out.append((at, at + len(w), i))
                at += len(w)
            spans.append(out)
        links = [(x[2], y[2]) for x in spans[0] for y in spans[1] if x[0] < y[1] and y[0] < x[1]]
        cuts = sorted({x[1] for x in spans[0]} & {y[1] for y in spans[1]})
        groups = ";".join("|".join(",".join(str(i) for s, e, i in side if low <= s and e <= high) for side in spans)
                          for low, high in zip([0, *cuts], cuts))
        strength.update(links)
        found.append((len(ids[0]), len(ids[1]), len(cuts), links, sha256(groups.encode()).hexdigest()))
    best = Counter()
    for (_, y), n in strength.items():
        best[y] = max(best[y], n)
    return [(0, 0, 0, 0, 0, 0, "") if f is None else (
        *f[:3], len(f[3]), sum(strength[x] == best[x[1]] for x in f[3]), sum(strength[x] for x in f[3]), f[4]) for f in found]


def test_alignment_equals_every_pair_of_tokens(spark, monkeypatch):
    pick = random.Random(5)
    words = ["the", "The", "colour", " ", "  ", "\n", "né", "été", "𝒳", "日本語", "<s>", "<|endoftext|>", "12345", "it's", "▁", "ﬁ", "á", "\t", "\x00"]
    texts = [" ".join(pick.choice(words) for _ in range(pick.randint(1, 12))) for _ in range(120)]
    texts += ["".join(pick.choice(words) for _ in range(pick.randint(1, 12))) for _ in range(120)]
    texts += [None, "", " ", "x" * 3000, *["the same text"] * 40]
    monkeypatch.setattr(alignment, "PACK_BYTES", 500)
    rows = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, digest int, n_a string")
    got = {r[0]: tuple(r)[1:] for r in align_tokenizers(rows, *FILES).collect()}
    assert got == dict(enumerate(plain(texts)))


def test_no_rows_and_repeated_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokenizers(empty, *FILES).collect() == []
    rows = spark.createDataFrame([(1, "one"), (1, "one"), (None, "two"), (3, None)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_links > 0) for r in align_tokenizers(rows, *FILES).collect()) == [
        (0, True), (1, True), (1, True), (3, False)]
