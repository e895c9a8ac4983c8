"""Token counts of whole texts, with a cache keyed by content and tokenizer.

Each text and the tokenizer file have a digest.  Texts whose digest is stored
for this tokenizer are not encoded again; of the others each distinct text is
encoded once, and its count is appended to the cache.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.llm.staging import stage
from moodmill.session import bound_batches

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"
#: Tokenizers that this worker has loaded, by version.
_LOADED: dict[str, object] = {}


def tokenizer_digest(model: bytes) -> str:
    """The version of a tokenizer: the SHA-256 of its file."""
    return hashlib.sha256(model).hexdigest()


def _pieces(model: bytes):
    version = tokenizer_digest(model)
    if version not in _LOADED:
        import sentencepiece
        _LOADED[version] = sentencepiece.SentencePieceProcessor(model_proto=model)
    return _LOADED[version]


def _encode(model):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model.value)
        for batch in batches:
            counts = [len(pieces.encode(text.as_py(), num_threads=1)) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["digest", "n_tokens"])
    return encode


def count_tokens(docs: DataFrame, model: bytes, cache_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id_col, n_bytes, n_tokens`` for every row of ``docs``.

    ``n_bytes`` is the text's length in UTF-8.  A null text counts as empty,
    with no bytes and no tokens.  Rows with equal texts are all returned, but
    encoded once.  ``cache_path`` is a shared folder, made if missing; it can
    serve many tokenizers and tables.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    version = tokenizer_digest(model)
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_path)

    def cached() -> DataFrame:
        stored = spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("tokenizer") == version)
        return stored.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))
    keyed = stage(texts.select("id", "digest", F.octet_length("text").cast("long").alias("n_bytes")), "digests")
    misses = (keyed.groupBy("digest").agg(F.min(F.struct("id")).alias("row"))
              .join(cached(), "digest", "left_anti").select("digest", "row.id"))
    same = texts["digest"].eqNullSafe(misses["digest"]) & texts["id"].eqNullSafe(misses["id"])
    shared = spark.sparkContext.broadcast(model)
    new = texts.join(misses, same, "left_semi").select("digest", "text").mapInArrow(
        _encode(shared), "digest binary, n_tokens long")
    (new.select(F.lit(version).alias("tokenizer"), F.col("digest"), "n_tokens")
     .write.mode("append").parquet(cache_path))
    return keyed.join(cached(), "digest").select(F.col("id").alias(id_col), "n_bytes", "n_tokens")
