"""Count the tokens of texts without encoding most of them.

A vocabulary piece whose own text encodes to that one piece needs no merging:
loading a model tries every piece once and keeps those. Texts are split where
no piece can reach across (before blanks and at line ends); parts that are such
pieces count as one token, and only the rest is encoded, in one call per text. The ``sentencepiece`` model file must be at the
same path on every node.

Null and empty texts have no tokens.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from genowatch.llm.token_encoding import vocabulary_path
from genowatch.session import read_table

MODEL_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
_BLANK = "▁"


class PieceCounter:
    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i).replace(_BLANK, " ") for i in range(self.model.vocab_size()) if not (self.model.is_control(i) or self.model.is_byte(i) or self.model.is_unknown(i))]
        if any("\n" in p or " " in p.lstrip(" ") for p in pieces):
            raise ValueError("the vocabulary has pieces that reach across words or lines")
        self.line_end = len(self.model.encode("\n"))
        self.parts = re.compile(r"\n| *[^ \n]+| +")
        self.whole = {"\n"} | {p for p in pieces if self._merged([p]) == 1}

    def _merged(self, parts: list[str]) -> int:
        """Tokens of all parts. A line end, always one token, before each keeps the parts apart."""
        return len(self.model.encode("\n" + "\n".join(parts))) - self.line_end - (len(parts) - 1) if parts else 0

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        parts = self.parts.findall(" " + text.replace(_BLANK, " "))
        rest = [p for p in parts if p not in self.whole]
        return len(parts) - len(rest) + self._merged(rest)


@lru_cache(maxsize=2)
def _counter(path: str) -> PieceCounter:
    return PieceCounter(path)


def token_count(text: Column, path: str) -> Column:
    """The number of tokens of ``text``."""

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        counter = _counter(path)
        return pa.array([counter.count(t.as_py()) for t in texts], pa.int64())

    return count(text)


def token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it exceeds the token limit."""
    text = F.coalesce("text", F.lit(""))
    counted = read_table(spark, folder, "documents").select("doc_id", F.octet_length(text).cast("bigint").alias("n_bytes"), token_count(F.col("text"), vocabulary_path(MODEL_FILE)).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
