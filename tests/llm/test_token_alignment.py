"""Tokenizer alignment against links found token by token in plain Python."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from epispark.llm import token_alignment


@pytest.fixture(scope="module")
def encoders():
    return token_alignment.Encoders(token_alignment.read_vocabularies())


def spans(ids, table):
    out, end = [], 0
    for i in ids:
        out.append((end, end + len(table[i]), i))
        end = out[-1][1]
    return out


def whole(text, encoders):
    """Both encodings of a text taken as a whole."""
    ids = (encoders.first(" " + text), encoders.pieces.encode([text])[0]) if text else ([], [])
    same = all(b"".join(table[i] for i in own) == (" " + text).encode() for table, own in zip((encoders.first_bytes, encoders.second_bytes), ids)) if text else True
    return ids if same else ([], [])


def by_hand(rows, encoders):
    found, counts = [], Counter()
    for doc, text in rows:
        first, second = whole(text, encoders)
        a, b = spans(first, encoders.first_bytes), spans(second, encoders.second_bytes)
        links = [(x, y) for s, e, x in a for t, f, y in b if s < f and t < e]
        groups, start = [], 0
        for end in sorted({e for _, e, _ in a} & {e for _, e, _ in b}):
            groups.append("|".join(",".join(str(i) for s, _, i in side if start <= s < end) for side in (a, b)))
            start = end
        found.append((doc, len(a), len(b), len(groups), links, sha256(";".join(groups).encode()).hexdigest() if groups else ""))
        counts.update(set(links))
    best = Counter()
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    return [(doc, n_a, n_b, n_groups, len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links), digest)
            for doc, n_a, n_b, n_groups, links, digest in found]


# Made-up texts: odd characters, control strings of the tokenizers, long white space, repeated rows.
TEXTS = [(None, None), (1, ""), (2, " " * 3000 + "x"), (3, "<|endoftext|> <s> a▁b é\0日本\n\n  x"), (3, "ab"), (3, "ab"), (4, "퟿ ~"),
         (5, "x" * 700), (6, "The quick brown foxes weren't jumping over 12345 dogs — naïvely, überall. " * 4), (7, "\n \n"), (8, "a　b\r\n")]


@pytest.mark.parametrize("shared_bytes", [token_alignment.SHARED_BYTES, 1000])
def test_alignment(spark, encoders, monkeypatch, shared_bytes):
    monkeypatch.setattr(token_alignment, "SHARED_BYTES", shared_bytes)
    docs = spark.createDataFrame([(*r, "old") for r in TEXTS], "doc_id long, text string, n_links string")
    found = token_alignment.align_tokenizers(docs)
    assert found.columns == ["doc_id", *token_alignment.RESULTS]
    key = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, found.collect()), key=key) == sorted(by_hand(TEXTS, encoders), key=key)
    assert token_alignment.align_tokenizers(docs.limit(0)).isEmpty()


def test_groups_cover_the_text(spark, encoders):
    files = spark.sparkContext.broadcast(token_alignment.read_vocabularies())
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string")
    rows = token_alignment.aligned_groups(token_alignment.encode_with_both(docs, files), files).collect()
    texts = []
    for row in rows:
        sides = [(b"".join(encoders.first_bytes[i] for i in g.first), b"".join(encoders.second_bytes[i] for i in g.second)) for g in row.groups]
        assert all(a == b for a, b in sides)
        texts.append(b"".join(a for a, _ in sides).decode()[1:])
    assert sorted(texts) == sorted(t if t and whole(t, encoders)[0] else "" for _, t in TEXTS)


def test_specials_and_white_space_are_plain_text(encoders):
    assert b"".join(encoders.first_bytes[i] for i in encoders.first(" " * 2000 + "<|endoftext|>")) == b" " * 2000 + b"<|endoftext|>"
    for text in ("a  b", " \n\n x", "it's  "):
        assert encoders.slow.encode(text, add_special_tokens=False).ids == encoders.fast.encode_ordinary(text)


def test_words_encode_as_in_their_text(encoders):
    rng = np.random.default_rng(6)
    parts = ["a", "The", "'s", "don't", " ", " ", " ", "  ", "\n", "\t", "\u3000", "\xa0", "\x1c", "12", "é", "日本", "▁", "--", ".", "\u0301", "ﬁ", "<s>"]
    for _ in range(3000):
        text = "".join(rng.choice(parts, 9))
        assert tuple(np.frombuffer(ids, encoders.kind).tolist() for ids in encoders.packed(text)) == tuple(whole(text, encoders)), repr(text)


def test_new_words_are_encoded_together(encoders, monkeypatch):
    calls = []

    class Counted:
        def encode(self, *args, **options):
            calls.append(args)
            return pieces.encode(*args, **options)

    pieces = encoders.pieces
    monkeypatch.setattr(encoders, "pieces", Counted())
    texts = [" ".join(f"wörd{i}x{k}" for i in range(300)) for k in range(5)]
    found = encoders.packed_texts(texts)
    assert len(calls) == 1
    assert [tuple(np.frombuffer(ids, encoders.kind).tolist() for ids in f) for f in found] == [tuple(pieces_of(t, encoders, pieces)) for t in texts]


def pieces_of(text, encoders, pieces):
    return encoders.first(" " + text), pieces.encode(text)
