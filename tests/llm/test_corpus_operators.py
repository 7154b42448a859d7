"""Corpus operators against brute force, the libraries and hand-made rows.

All texts, secrets and toxic words below are made up for the tests.
"""

import collections
import itertools
import os
import random
import re

import pytest
from pyspark.sql import functions as F
from datasets import sf_dir
from genowatch.llm import (decontamination, jaccard_join, line_cleaning, passage_quality, secret_scan,
                           token_counts, token_encoding, toxicity, warc_archives)

ODD_TEXTS = [None, "", "  ", "one", "a\x1cb c d", "<|endoftext|>x<|startoftext|>", "ΣΑΣ ÉCOLE İstanbul ﬁ é", "it's we'LL 123", "日本語\r\n\tx", "a" * 3000 + "▁▁ b  c  ", "\n\nx\n", "😀😀 x"]


def frame(spark, texts, first=1):
    """Documents with a clashing extra column and, at the end, a repeated row and a null id."""
    rows = [(i, t, "x") for i, t in enumerate(texts, first)]
    return spark.createDataFrame([*rows, rows[-1], (None, texts[-1], "x")], "doc_id long, text string, n_words string")


def test_token_ids_counts_and_decoded_text_equal_the_libraries(spark):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    path, model = token_encoding.vocabulary_path(), token_encoding.vocabulary_path(token_counts.MODEL_FILE)
    library, pieces = Tokenizer.from_file(path), SentencePieceProcessor(model_file=model)
    rows = token_encoding.encode_documents(frame(spark, ODD_TEXTS), path).collect()
    counts = frame(spark, ODD_TEXTS).select("doc_id", token_counts.token_count(F.col("text"), model).alias("n")).collect()
    for row, count in zip(rows, counts, strict=True):
        text = ODD_TEXTS[(row.doc_id or len(ODD_TEXTS)) - 1] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert row.ids == ids and row.decoded == library.decode(ids, skip_special_tokens=False)
        assert count.n == len(pieces.encode(text))


def test_secrets_and_trigram_queries(spark):
    texts = ["x PassWord = 'abcdefgh1' y", "token: short", "token=secret: abcdefghij", "AKIA" + "Z" * 12 + " AKIA1", "f" * 31 + " " + "0" * 32, "-----BEGIN RSA PRIVATE KEY-----", None]
    rows = frame(spark, texts).select("doc_id", secret_scan.secret_spans(F.col("text")).alias("s")).filter("doc_id is not null").dropDuplicates(["doc_id"]).orderBy("doc_id").collect()
    assert [[(s.kind, s.start, s.end) for s in r.s] for r in rows] == [[("assign", 2, 23)], [], [], [("access", 0, 16)], [("hex", 32, 64)], [("private_key", 0, 31)], []]
    assert secret_scan.trigram_query("[0-9a-f]+") == [] and secret_scan.trigram_query("AKIA[A-Z]+") == [[frozenset({"aki", "kia"})]]


@pytest.mark.parametrize("block", [32_000_000, 60])
def test_benchmark_windows_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block)
    rng = random.Random(4)
    words = [f"w{k}" for k in range(6)]
    items = [" ".join(rng.choices(words, k=n)) for n in (1, 3, 13, 20, 30)] + ["", None, "W1, w2; w3"]
    texts = [" ".join(rng.choices([*words[1:], "zz"], k=n)) + " " + (items[k % 5] or "") for k, n in enumerate((0, 5, 400, 60, 900))] + [None, "", items[4].upper()]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_benchmark_passages(frame(spark, texts), benchmark, "o").select("doc_id", "o.*").filter("doc_id is not null").distinct()

    def split(text):
        return re.findall(r"[a-z0-9]+", (text or "").lower())

    for row in found.collect():
        doc, hit, names = split(texts[row.doc_id - 1]), set(), set()
        for name, item in enumerate(map(split, items)):
            size = min(13, len(item))
            windows = {tuple(item[k:k + size]) for k in range(len(item) - size + 1)} if size else set()
            for k in range(len(doc) - size + 1):
                if tuple(doc[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    names.add(str(name))
        assert (row.n_words, row.n_hit, row["items"]) == (len(doc), len(hit), sorted(names))


def test_similar_documents_form_components(spark):
    rng = random.Random(2)
    base = [f"w{rng.randrange(500)}" for _ in range(80)]
    texts = [None, "", "one two", "ONE two", " ".join(base)]
    for _ in range(60):
        copy = list(base)
        for _ in range(rng.randrange(1, 5)):
            copy[rng.randrange(80)] = f"n{rng.randrange(9999)}"
        texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    documents = frame(spark, texts)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicate_documents(documents).filter("doc_id is not null").collect()}
    assert got == {k + 1: (len(sets[k]), root[k] + 1) for k in range(len(texts))}
    kept = jaccard_join.one_of_each_group(documents.filter("doc_id is not null"))
    assert kept.columns == documents.columns and {r.doc_id for r in kept.collect()} == {k + 1 for k in range(len(texts)) if root[k] == k}


def test_line_cleaning_counts_repeated_words(spark):
    words = " ".join(f"w{k}" for k in range(10))
    texts = [None, "", words, f"{words}\n{words} end", " ".join(["x"] * 40), " | ".join(["menu"] * 30), "plain words of a clean text go here. " * 1 + words + " and some more words to make it long."]
    rows = {r.doc_id: r for r in line_cleaning.clean_lines(frame(spark, texts)).filter("doc_id is not null").collect()}
    assert [rows[k + 1].n_repeat_words for k in range(len(texts))] == [0, 0, 0, 20, 40, 59, 0]
    assert [rows[k + 1].kept for k in range(len(texts))] == [False] * 6 + [True]


def test_navigation_bars_of_three_short_entries_fail(spark):
    lines = {"Home | About | Contact": False, " Home » Our team » Contact us ": False, "Home | About": True, "a|b|c": True,
             "The ferry leaves at noon | the museum opens an hour later | bring a coat": True, "a | b | c | d": False}
    rows = spark.createDataFrame([(x,) for x in lines], "line string").select("line", line_cleaning.line_passes(F.col("line")).alias("passes")).collect()
    assert {r.line: r.passes for r in rows} == lines


def test_pages_survive_the_archives(spark, scratch_dir):
    pages = [(1, "http://x/ä b", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (5, "u", "WARC/1.1\r\n\r\nörtlich" * 999), (None, "u", "same")]
    archives = warc_archives.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), scratch_dir + "/warc")
    rows = {r.page_id: r for r in warc_archives.read_archives(archives).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in rows.items()} == {1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None), None: ("revisit", 2)}
    assert bytes(rows[5].payload).decode() == pages[4][2] and rows[1].payload_bytes == 4 and rows[1].payload_digest == rows[2].payload_digest


@pytest.mark.parametrize(("job", "label"), [(toxicity.document_toxicity_job, "toxic"), (passage_quality.document_quality_job, "quality")])
def test_classifiers_on_held_out_documents(spark, job, label):
    folder = sf_dir("sf0.1")
    scored = job(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").filter("held_out")
    counts = {(r[0], r[1]): r["count"] for r in scored.groupBy(label, "predicted").count().collect()}
    for truth, least in ((0, 0.95), (1, 0.75)):
        assert counts[truth, truth] >= least * sum(n for (t, _), n in counts.items() if t == truth)
