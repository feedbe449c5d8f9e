"""Token counts by source, language and tokenizer version, kept up to date by signed changes.

A store has two tables, each with one folder per batch:

* ``ledger``: for every document that the batch touched, its new count with
  sign +1 and the count it replaces with sign -1;
* ``totals``: the ledger's rows summed by source, language and version.

Totals are additive, so the current ones are the sum over all batches.  A
batch is computed against those committed before it.  What it has written
completely stays as it is: running any batch again changes nothing, and after a
failure only what is missing is written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.config import new_work_dir, path_exists
from gridtally.llm.textbytes import chunks, map_texts
from gridtally.llm.tokens import TOKENIZER_FILE, encoder, tokenizer_path

GROUP = ["source", "lang", "tokenizer_version"]
LEDGER = "doc_id long, source string, lang string, tokenizer_version string, documents long, tokens long"


def token_counts(docs: DataFrame, tokenizer_file: str, version: str) -> DataFrame:
    """doc_id, source, lang, tokenizer_version, documents (1) and tokens of whole texts; a null text has none."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file).encode
        for batch in batches:
            for chunk in chunks(batch, text=3):
                _, bounds = encode(chunk.column(3))
                n = chunk.num_rows
                yield pa.RecordBatch.from_arrays(
                    [*chunk.columns[:3], pa.array([version] * n, pa.string()), pa.array(np.ones(n, np.int64)),
                     pa.array(np.diff(bounds))], names=[*("doc_id", "source", "lang"), GROUP[2], "documents", "tokens"])

    return map_texts(docs.select(F.col("doc_id").cast("long"), "source", "lang", "text"), task, LEDGER)


def _stored(spark: SparkSession, location: str, table: str, schema: str) -> DataFrame:
    if not path_exists(spark, f"{location}/{table}"):
        return spark.createDataFrame([], f"{schema}, batch string")
    return spark.read.schema(f"{schema}, batch string").parquet(f"{location}/{table}")


def commit_batch(
    spark: SparkSession, location: str, batch: str, changed: DataFrame, deleted: DataFrame | None = None,
    tokenizer_file: str | None = None, version: str = TOKENIZER_FILE,
) -> None:
    """Adds new and revised documents, and takes out those whose doc_id is in ``deleted``.

    A revised document replaces its old count of the same tokenizer version; a deleted one no longer counts
    under any.  Within a batch each doc_id counts once; a document that is both changed and deleted is deleted.  A name that is already committed
    is skipped, so later changes need a batch of their own.
    """
    ledger, totals = (f"{location}/{table}/batch={batch}" for table in ("ledger", "totals"))
    if not path_exists(spark, f"{ledger}/_SUCCESS"):
        _write_ledger(spark, location, batch, changed, deleted, tokenizer_file, version)
    if not path_exists(spark, f"{totals}/_SUCCESS"):
        spark.read.schema(LEDGER).parquet(ledger).groupBy(*GROUP).agg(
            F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")
        ).write.mode("overwrite").parquet(totals)


def _write_ledger(
    spark: SparkSession, location: str, batch: str, changed: DataFrame, deleted: DataFrame | None,
    tokenizer_file: str | None, version: str,
) -> None:
    new = token_counts(changed, tokenizer_path(tokenizer_file), version)
    first = F.min_by(F.struct("source", "lang", "documents", "tokens"), F.xxhash64("source", "lang", "tokens"))
    new = new.groupBy("doc_id", GROUP[2]).agg(first.alias("row")).select("doc_id", GROUP[2], "row.*")
    if deleted is not None:
        new = new.join(deleted.select("doc_id").distinct(), "doc_id", "left_anti")
    columns = [F.col(c) for c in ("doc_id", *GROUP, "documents", "tokens")]
    new.select(*columns).write.mode("overwrite").parquet(f"{location}/incoming/batch={batch}")
    new = spark.read.schema(LEDGER).parquet(f"{location}/incoming/batch={batch}")

    others = _stored(spark, location, "ledger", LEDGER).where(F.col("batch") != batch)
    touched = others.join(new.select("doc_id", GROUP[2]), ["doc_id", GROUP[2]], "left_semi")
    if deleted is not None:  # no longer in ``new``, and gone under every version
        touched = touched.unionByName(others.join(deleted.select(F.col("doc_id").cast("long")), "doc_id", "left_semi"))
    replaced = touched.groupBy("doc_id", *GROUP).agg(
        (-F.sum("documents")).alias("documents"), (-F.sum("tokens")).alias("tokens")).where("documents != 0")
    new.select(*columns).unionByName(replaced.select(*columns)).write.mode("overwrite").parquet(
        f"{location}/ledger/batch={batch}")


def current_totals(spark: SparkSession, location: str) -> DataFrame:
    """source, lang, tokenizer_version, documents, tokens over all committed batches."""
    totals = _stored(spark, location, "totals", ", ".join(LEDGER.split(", ")[1:]))
    return totals.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where(
        "documents != 0")


def corpus_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits the whole documents table as one batch to a new store and returns the store's totals."""
    location = new_work_dir(spark, "token-totals")
    commit_batch(spark, location, "documents", spark.read.parquet(f"{data_dir}/documents.parquet"))
    return current_totals(spark, location)
