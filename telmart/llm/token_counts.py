"""Token counts with a whole-token shortcut.

A sentencepiece BPE model never joins text across the start of a word when no piece of
its vocabulary holds a space mark after another character.  The counter proves that once
from the vocabulary, and finds which pieces encode alone as one token.  A text is then cut
before each word; words on that list count as one token and only the others are merged.
"""

from __future__ import annotations

import os

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telmart.llm.text import in_pieces, utf8

SPACE_MARK = "▁"
# Merged words kept per task, and the longest one worth keeping.
CACHED_WORDS = 400_000
CACHED_BYTES = 64


class WordCosts(dict):
    """Tokens of a word that follows a space, by the word's UTF-8 bytes.

    Starts with the vocabulary's whole-token words and merges others when first asked.
    """

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(SPACE_MARK in p.lstrip(SPACE_MARK) for p in pieces):
            raise ValueError("the vocabulary has pieces that span words")
        words = [p[1:] for p in pieces if p[0] == SPACE_MARK and p[1:2] != SPACE_MARK]
        encoded = self.model.encode(words, num_threads=1)
        super().__init__({w.encode(): 1 for w, ids in zip(words, encoded) if len(ids) == 1})
        self[b""] = 1  # a space alone
        self.whole = len(self)

    def __missing__(self, word: bytes) -> int:
        n = len(self.model.encode(word.decode("utf-8", "replace")))
        if len(word) <= CACHED_BYTES:
            if len(self) > self.whole + CACHED_WORDS:
                self.__init__(self.model.serialized_model_proto())
            self[word] = n
        return n

    def count(self, text: bytes) -> int:
        """Tokens of a whole text, as the model itself would give them."""
        if not text:
            return 0
        words = text.replace(SPACE_MARK.encode(), b" ").split(b" ")
        if b"" not in words:
            return sum(map(self.__getitem__, words))
        total = spaces = 0
        for word in words:
            if word:
                total += self[b" " * spaces + word]
                spaces = 0
            else:
                spaces += 1
        return total + (self[b" " * (spaces - 1)] if spaces else 0)


def count_tokens(docs: DataFrame, model_file: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document.

    ``model_file`` is a sentencepiece BPE model (by default ``piece_bpe_32k.model`` in the
    folder that TOKENIZER_DIR names); the file is read once and its bytes travel with the
    job.  Returns ``doc_id, n_bytes, n_tokens, over_limit``, one row per input row.
    Null and empty texts have no bytes and no tokens; other columns are ignored.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(model_file, "rb") as f:
        model = f.read()

    def count(batches):
        costs = WordCosts(model)
        for batch in in_pieces(batches):
            texts = utf8(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, texts), pa.int64()),
                 pa.array(map(costs.count, texts), pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    counted = rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
