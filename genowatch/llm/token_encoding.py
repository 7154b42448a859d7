"""Encode texts with a byte-pair vocabulary and decode the ids again.

Two neighbouring bytes that stand side by side in no vocabulary token can never
be merged, so a word is cut between them, each fragment is encoded on its own
and the ids are joined. Words and fragments repeat, so both are remembered up
to a bound. The vocabulary is a ``tokenizers`` JSON file with word ends, whose
words never cross white space; the file must be at the same path on every node.

Null texts are empty; empty texts have no ids and decode to an empty text.
Special tokens written out in a text are encoded as such, as the library does.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from tokenizers import Tokenizer
from tokenizers.models import BPE

from genowatch.llm.text_arrays import text_slices
from genowatch.session import read_table

VOCABULARY_FILE = "word_bpe_49k.json"
_REMEMBERED = 200_000
_LONGEST_REMEMBERED = 64
#: Printable ASCII and the letters up to ÿ need no library call: they are in normal form, and
#: this is how the vocabulary splits them once they are in lower case.
_PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ \t\n\r]*")
_PLAIN_PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ \t\n\r]+")
#: Byte-level vocabularies write bytes without a printable character as characters from 256 on.
_UNPRINTABLE = [b for b in range(256) if not (0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or b >= 0xAE)]
_BYTE_NAMES = {b: 256 + k for k, b in enumerate(_UNPRINTABLE)}


def vocabulary_path(name: str = VOCABULARY_FILE) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class PairEncoder:
    """Encodes words after cutting them at impossible pairs; only a word's last fragment has the word end."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.library = Tokenizer.from_file(path)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.ending, self.inner = self.library.model, BPE(model["vocab"], merges)
        stems = [t.removesuffix(model["end_of_word_suffix"]) for t in model["vocab"]]
        self.joined = {stem[k:k + 2] for stem in stems for k in range(len(stem) - 1)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.forget()

    def forget(self) -> None:
        """Drop the remembered pieces and fragments."""
        self.fragments: dict[tuple[str, bool], list[int]] = {}
        self.known: dict[str, int] = {}
        self.known_ids, self.known_bounds = array("i"), array("q", [0])

    def fragment(self, text: str, last: bool) -> list[int]:
        found = self.fragments.get((text, last))
        if found is None:
            found = [token.id for token in (self.ending if last else self.inner).tokenize(text)]
            if len(text) <= _LONGEST_REMEMBERED:
                if len(self.fragments) >= _REMEMBERED:
                    self.fragments.clear()
                self.fragments[text, last] = found
        return found

    def pieces(self, text: str) -> list[str]:
        """The parts of a text that are merged on their own, and its special tokens."""
        if _PLAIN.fullmatch(text) and "<|" not in text:
            return _PLAIN_PIECES.findall(text.lower())
        out: list[str] = []
        for word in text.replace("\n", " ").split(" "):
            if _PLAIN.fullmatch(word) and "<|" not in word:
                out += _PLAIN_PIECES.findall(word.lower())
                continue
            for part in self.special_pattern.split(word):
                if part in self.special:
                    out.append(part)
                elif part:
                    out += [piece for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(part))]
        return out

    def _cut(self, piece: str) -> list[int]:
        ids, start = [], 0
        for k in range(1, len(piece)):
            if piece[k - 1:k + 1] not in self.joined:
                ids += self.fragment(piece[start:k], False)
                start = k
        return ids + self.fragment(piece[start:], True)

    def encode(self, texts: pa.Array) -> pa.Array:
        parts, lengths = [], []
        for rows, _, _ in text_slices(texts):
            if len(self.known) >= _REMEMBERED:
                self.forget()
            codes, sizes = [], []
            for text in texts[rows].to_pylist():
                pieces = self.pieces(text or "")
                found = list(map(self.known.get, pieces))
                if None in found:
                    found = [self._remember(p) if code is None else code for p, code in zip(pieces, found, strict=True)]
                codes += found
                sizes.append(len(found))
            ids, counts = self._known_ids(np.array(codes, np.int64), np.cumsum(sizes), np.array(sizes))
            parts.append(ids)
            lengths.append(counts)
        offsets = np.concatenate(([0], np.cumsum(np.concatenate(lengths)))) if lengths else np.zeros(1)
        return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(np.concatenate(parts) if parts else np.zeros(0, np.int32)))

    def _known_ids(self, code: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of remembered pieces, and how many each text has; the views of the arrays end with the call."""
        bounds, ids = np.frombuffer(self.known_bounds, np.int64), np.frombuffer(self.known_ids or array("i", [0]), np.int32)
        count = bounds[code + 1] - bounds[code]
        total = np.concatenate(([0], np.cumsum(count)))
        return ids[np.arange(total[-1]) - np.repeat(total[:-1] - bounds[code], count)], total[ends] - total[ends - sizes]

    def _remember(self, piece: str) -> int:
        code = self.known.get(piece)
        if code is None:
            named = piece if piece.isascii() or not _PLAIN.fullmatch(piece) else piece.encode().decode("latin-1").translate(_BYTE_NAMES)
            self.known_ids.extend([self.special[piece]] if piece in self.special else self._cut(named))
            code = len(self.known_bounds) - 1
            self.known_bounds.append(len(self.known_ids))
            self.known[piece] = code
        return code


class TokenDecoder:
    """Joins the tokens of ids with blanks, as the library decodes a vocabulary without a decoder."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        names = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        tokens = [(names.get(i, "") + " ").encode() for i in range(max(names) + 1)]
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.bounds = np.concatenate(([0], np.cumsum([len(t) for t in tokens])))

    def decode(self, ids: pa.Array) -> pa.Array:
        out: list[str] = []
        for row in ids:
            tokens = np.asarray(row.values) if row.is_valid else ()
            if not len(tokens):
                out.append("")
                continue
            start = self.bounds[tokens]
            count = self.bounds[tokens + 1] - start
            total = np.cumsum(count)
            at = np.arange(total[-1]) - np.repeat(total - count - start, count)
            out.append(self.bytes[at[:-1]].tobytes().decode())
        return pa.array(out, pa.string())


@lru_cache(maxsize=2)
def _encoder(path: str) -> PairEncoder:
    return PairEncoder(path)


@lru_cache(maxsize=2)
def _decoder(path: str) -> TokenDecoder:
    return TokenDecoder(path)


def encode_documents(documents: DataFrame, path: str) -> DataFrame:
    """``doc_id``, the token ``ids`` and the ``decoded`` text of every document.

    Results leave a task in small slices of text, so its memory does not grow
    with the rows that Spark hands over at once.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = _encoder(path), _decoder(path)
        for batch in batches:
            doc_ids, texts = batch.columns
            for rows, _, _ in text_slices(texts):
                ids = encoder.encode(texts[rows])
                yield pa.RecordBatch.from_arrays([doc_ids[rows], ids, decoder.decode(ids)], ["doc_id", "ids", "decoded"])
        encoder.forget()

    schema = StructType([documents.schema["doc_id"], StructField("ids", ArrayType(IntegerType())), StructField("decoded", StringType())])
    return documents.select("doc_id", "text").mapInArrow(encode, schema)


def token_round_trip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    encoded = encode_documents(read_table(spark, folder, "documents"), vocabulary_path())
    return encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
