"""Token alignment against the tokenizer libraries and a byte-by-byte version. All texts are made up for the tests."""

import collections
import hashlib
import random

from genowatch.llm import token_alignment
from genowatch.llm.token_encoding import vocabulary_path

TEXTS = [None, "", " ", "one", "One two  three", "<|endoftext|> is plain text here", "it's  we'LL 123\n\n\tnew line \n", "日本語とかな 😀😀 ÀÉ ß", "▁ piece blank", "a\x1cb\x85c​d　e", "tokenisation misaligned " * 40]


def brute_force(texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary_path(token_alignment.BYTE_VOCABULARY))
    library.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=vocabulary_path(token_alignment.PIECE_VOCABULARY))
    vocabularies = token_alignment.ByteVocabulary(vocabulary_path(token_alignment.BYTE_VOCABULARY)), token_alignment.PieceVocabulary(vocabulary_path(token_alignment.PIECE_VOCABULARY))
    rows, counts = [], collections.Counter()
    for text in texts:
        ids = (library.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)) if text else ([], [])
        tokens = [[v.data[v.starts[i]:v.starts[i] + v.sizes[i]].tobytes() for i in side] for v, side in zip(vocabularies, ids, strict=True)]
        if not text or any(b"".join(t) != (" " + text).encode() for t in tokens):
            rows.append(((), (), (), []))
            continue
        ends = [[sum(map(len, t[:k + 1])) for k in range(len(t))] for t in tokens]
        links = [(a, b) for a, x in zip(ids[0], ends[0], strict=True) for b, y in zip(ids[1], ends[1], strict=True) if x == y]
        counts.update(links)
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups = ["|".join(",".join(str(i) for i, e in zip(side, at, strict=True) if low < e <= high) for side, at in zip(ids, ends, strict=True)) for low, high in zip([0, *cuts], cuts, strict=False)]
        rows.append((*ids, groups, links))
    most = collections.Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [(len(a), len(b), len(g), len(k), sum(counts[x] == most[x[1]] for x in k), sum(counts[x] for x in k), hashlib.sha256(";".join(g).encode()).hexdigest() if g else "") for a, b, g, k in rows]


def aligned(spark, texts):
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_a string").repartition(3)
    found = token_alignment.align_tokens(table, vocabulary_path(token_alignment.BYTE_VOCABULARY), vocabulary_path(token_alignment.PIECE_VOCABULARY))
    return [tuple(r)[1:] for r in sorted(found.collect())]


def test_alignment_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "_CHUNK_BYTES", 400)
    rng = random.Random(5)
    letters = [chr(c) for c in (*range(9, 14), *range(32, 600), *range(0x2000, 0x2100), *range(0x3040, 0x3100), 0x1F600) if c != 0x2581]
    texts = TEXTS + ["".join(rng.choices(letters, k=rng.randrange(1, 60))) for _ in range(60)] + TEXTS[4:7] + ["long " * 80_000]
    short = texts[:-1]
    assert aligned(spark, short) == brute_force(short)
    n_a, n_b, groups, links, *_ = aligned(spark, texts)[-1]
    assert (n_a, n_b, groups, links) == (80_001, 80_001, 80_001, 80_001)


def test_overlapping_tokens_stay_within_their_group():
    import numpy as np

    a, b = np.array([1, 4, 6, 9]), np.array([3, 4, 8, 9])
    groups_a, groups_b = token_alignment.token_groups(a, b)
    assert groups_a.tolist() == [0, 0, 1, 1] and groups_b.tolist() == [0, 0, 1, 1]
    left, right = token_alignment.overlapping_tokens(a, b)
    assert list(zip(left.tolist(), right.tolist(), strict=True)) == [(0, 0), (1, 0), (1, 1), (2, 2), (3, 2), (3, 3)]


def test_no_documents(spark):
    assert aligned(spark, []) == []
    assert aligned(spark, [None, ""]) == [(0,) * 6 + ("",)] * 2
