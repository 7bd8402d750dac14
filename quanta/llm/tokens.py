"""Token counts of whole texts."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: No byte-level token spans a blank that follows a letter, digit or stop, and none depends on what stands before it.
SAFE_CUT = re.compile(r"(?<=[0-9A-Za-z.,]) ")
PIECE_CHARS = 20_000
BATCH_BYTES = 1 << 20


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """The tokenizer in ``path``, loaded once per worker process, without padding or truncation."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` cut where it doesn't change the tokens, after ``size`` characters or as soon as possible then."""
    start = 0
    while len(text) - start > size and (cut := SAFE_CUT.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def count_tokens(texts: Iterable[str], tokenizer) -> np.ndarray:
    """Number of tokens of each text; pieces are encoded in batches of similar bytes."""
    counts, owners, batch, held = [], [], [], 0

    def flush():
        for owner, encoding in zip(owners, tokenizer.encode_batch_fast(batch, add_special_tokens=False)):
            counts[owner] += len(encoding)
        owners.clear()
        batch.clear()

    for i, text in enumerate(texts):
        counts.append(0)
        for piece in pieces(text):
            owners.append(i)
            batch.append(piece)
            held += len(piece)
            if held >= BATCH_BYTES:
                flush()
                held = 0
    flush()
    return np.array(counts, np.int64)


def token_counts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 512) -> DataFrame:
    """``(id, n_bytes, n_tokens, over_limit)`` for every row of ``docs``; null counts as empty.

    ``tokenizer_file`` is a byte-level ``tokenizers`` file that all executors
    can read.  No begin, end or other special tokens are added; their strings
    inside a text count as the library reads them.  Bytes that aren't UTF-8
    are read as replacement characters.
    """
    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_file)
        for rows in batches:
            texts = (x.as_py().decode("utf-8", "replace") for x in rows.column(2))
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(count_tokens(texts, tokenizer))],
                                             names=["id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(counted, f"id {kind}, n_bytes long, n_tokens long")
                .select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
