"""Hourly summaries maintained straight from the post stream.

An hour T closes one hour after it ends, as an hourly batch run would see
it: a result counts in T's window only if its record arrived by T + 1 hour,
and in a later hour's day totals only if it arrived by that hour + 1 hour.

Each micro-batch is reduced, inside ``foreachBatch``, to counts per
(window end, first day-total hour at which the row is visible, grid, score,
counted-in-window flag).  These counts are the job's state: written per
batch under ``batch_id=N`` (a rerun of a batch overwrites its own folder, so
nothing is counted twice) and partitioned by day.  After each batch the
stream's progress (latest arrival seen of each shard) decides which hours have
closed: those that every shard has passed by more than an hour, so that a shard
that lags behind loses nothing.  A shard that has been silent for as long as the
stream keeps its records has ended or has nothing left to deliver, and holds up
no hour.  Those hours are computed from the counts of
their days and appended to the outputs, each hour once.  At the end of a finite input, :func:`flush`
closes the remaining hours.  Restarting the query resumes from its
checkpoint; hours already emitted are not emitted again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridtally import schemas
from gridtally.config import new_work_dir, path_exists, use_utc
from gridtally.functions import columns as C
from gridtally.operators import hours as H
from gridtally.operators import results as R
from gridtally.operators import summaries as S
from gridtally.sources import tables
from gridtally.sources.folders import FolderTable

TRIGGER = "15 seconds"
#: As long as a stream retains records.
SILENT = dt.timedelta(hours=24)

COUNTS_SCHEMA = (
    "hour_end timestamp, vbucket timestamp, attempts array<array<int>>, score string, "
    "in_window boolean, n bigint, day date"
)
COUNT_KEYS = ["hour_end", "vbucket", "attempts", "score", "in_window", "day"]


def batch_counts(records: DataFrame) -> DataFrame:
    """Pre-aggregates one micro-batch, by shard: its results rows with ``arrival_ts``, and its other records.

    The latter have no ``hour_end``; like all others, they count for their shard's first and last arrival.
    ``vbucket`` is the first hour whose day total can see the row: not before
    its day-total bucket, and not before the first hour T with
    ``arrival_ts <= T + 1 hour``; null when that falls after the row's day.
    """
    r = records.select(
        "shard_id",
        "arrival_ts",
        C.hour_end("created_at").alias("hour_end"),
        F.to_date("created_at").alias("day"),
        F.greatest(
            C.day_total_bucket("created_at"), C.hour_end(F.col("arrival_ts") - C.one_hour())
        ).alias("first_visible"),
        "attempts",
        C.score("attempts_count", "attempts").alias("score"),
        (F.col("arrival_ts") <= C.hour_end("created_at") + C.one_hour()).alias("in_window"),
    )
    r = r.withColumn(
        "vbucket", F.when(C.totals_day("first_visible") == F.col("day"), F.col("first_visible"))
    )
    return r.groupBy("shard_id", *COUNT_KEYS).agg(
        F.count(F.lit(1)).alias("n"), F.min("arrival_ts").alias("first_arrival"), F.max("arrival_ts").alias("last_arrival")
    )


PROGRESS = "latest_arrivals map<string,timestamp>, first_hour timestamp, last_hour timestamp, emitted_from timestamp, emitted_through timestamp"
PROGRESS_SCHEMA = f"{PROGRESS}, batch_id long"

OUTPUTS = {
    "hourly_summaries": "hour_end timestamp, results_last_hour bigint, unique_results_last_hour bigint",
    "score_distribution": "hour_window timestamp, score string, score_total_count bigint",
    "top_grids": "hour_window timestamp, rank int, result array<array<int>>, total_count bigint",
    "hourly_stats": "hour_window timestamp, results_last_hour bigint, unique_results_last_hour bigint, "
                    "results_total_count bigint, unique_results_total_count bigint",
}


class StreamSummaries:
    """State and outputs of one streaming summaries job under ``location``.

    * ``counts/day=D/batch_id=N``: the pre-aggregated counts of batch N for
      totals day D; closing hours reads only the folders of their days.
    * ``progress/batch_id=N``: one row of running values after batch N
      (latest arrival by shard, first and last window seen, first and last hour emitted).
      The row of the previous batch is kept in memory and read back from
      storage only after a restart or when a batch is replayed.
    * ``<output>/batch_id=N``: the hours batch N closed.
    """

    def __init__(self, spark: SparkSession, location: str, shards: Sequence[str] = ()):
        """``shards`` names all shards of the stream, so that hours also wait for those not heard of yet."""
        self.spark = spark
        self.shards = set(shards)
        self.location = location.rstrip("/")
        self._progress: tuple[int, dict] | None = None
        schema = StructType.fromDDL(f"{COUNTS_SCHEMA}, batch_id long")
        self.count_folders = FolderTable(spark, self.counts_path, schema, ["day", "batch_id"], "batch_id")

    @property
    def counts_path(self) -> str:
        return f"{self.location}/counts"

    @property
    def progress_path(self) -> str:
        return f"{self.location}/progress"

    def output_path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def _exists(self, path: str) -> bool:
        return path_exists(self.spark, path)

    def counts(self, days: list[dt.date], through_batch: int) -> DataFrame:
        """Counts of the given totals days written by batches up to ``through_batch``."""
        paths = [f"{self.counts_path}/day={d.isoformat()}" for d in days]
        paths = [p for p in paths if self._exists(p)]
        if not paths:
            return self.spark.createDataFrame([], COUNTS_SCHEMA + ", batch_id long")
        df = self.spark.read.schema(COUNTS_SCHEMA + ", batch_id long").option("basePath", self.counts_path).parquet(*paths)
        return self.count_folders.live(df).where(F.col("batch_id") <= through_batch)

    def merge_counts(self) -> int:
        """Merges the small count files of each day and adds up their counts; call it between batches.

        Returns the number of days merged.
        """
        def add_up(counts: DataFrame) -> DataFrame:
            return counts.groupBy(*[c for c in counts.columns if c != "n"]).agg(F.sum("n").alias("n"))

        return self.count_folders.merge(combine=add_up) if self._exists(self.counts_path) else 0

    def progress_before(self, batch_id: int) -> dict | None:
        """Running values after the last batch before ``batch_id``."""
        if self._progress is not None and self._progress[0] == batch_id - 1:
            return self._progress[1]
        if not self._exists(self.progress_path):
            return None
        rows = (
            self.spark.read.schema(PROGRESS_SCHEMA).parquet(self.progress_path)
            .where(F.col("batch_id") < batch_id).orderBy(F.desc("batch_id")).limit(1).collect()
        )
        return rows[0].asDict() if rows else None

    # ---------------------------------------------------------------- per batch

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        # The source delivers a batch once, and records are large.  One pass reduces them to counts by shard, which
        # are kept for the batch only; its results and its shards' progress both come from there.
        records = R.process_posts(batch.select("data", "arrival_ts", "shard_id"), keep=("arrival_ts", "shard_id"), all_records=True)
        by_shard = batch_counts(records).persist()
        try:
            self._process(by_shard, batch_id)
        finally:
            by_shard.unpersist()

    def _process(self, by_shard: DataFrame, batch_id: int) -> None:
        heard = by_shard.groupBy("shard_id").agg(
            F.min("first_arrival"), F.max("last_arrival"), F.min("hour_end"), F.max("hour_end")).collect()
        counts = by_shard.where(F.col("hour_end").isNotNull()).groupBy(*COUNT_KEYS).agg(F.sum("n").alias("n"))
        (counts.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .hint("rebalance", "day")  # one file per day and batch, more only if a day's counts are large
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day", "batch_id").parquet(self.counts_path))
        previous = self.progress_before(batch_id) or {}
        latest = dict(previous.get("latest_arrivals") or {})
        for shard in self.shards if heard else ():
            latest.setdefault(shard, min(first for _, first, *_ in heard))
        first_hour, last_hour = previous.get("first_hour"), previous.get("last_hour")
        for shard, _, last, low, high in heard:
            latest[shard] = _max(latest.get(shard), last)
            first_hour, last_hour = _min(first_hour, low), _max(last_hour, high)
        progress = {
            "latest_arrivals": latest,
            "first_hour": first_hour,
            "last_hour": last_hour,
            "emitted_from": previous.get("emitted_from"),
            "emitted_through": previous.get("emitted_through"),
        }
        if latest:
            # Hour T has closed once every shard that still delivers has a record later than T + 1 hour.
            active = [arrival for arrival in latest.values() if arrival >= max(latest.values()) - SILENT]
            self.emit(batch_id, progress, closed_before=min(active) - dt.timedelta(hours=1))
        self._save(batch_id, progress)

    def _save(self, batch_id: int, progress: dict) -> None:
        names = [part.split()[0] for part in PROGRESS.split(", ")]
        row = self.spark.createDataFrame([tuple(progress[k] for k in names)], PROGRESS)
        row.write.mode("overwrite").parquet(f"{self.progress_path}/batch_id={batch_id}")
        self._progress = (batch_id, progress)

    def emit(self, batch_id: int, progress: dict, closed_before: dt.datetime | None) -> None:
        """Computes and writes every hour closed by now and not yet emitted, and notes them in ``progress``.

        If a result for an hour before the first one emitted has come in since, the hours from there on follow now.
        """
        first, end, done = progress["first_hour"], progress["last_hour"], progress["emitted_through"]
        if first is None:
            return
        if closed_before is not None:
            end = min(end, H.as_hour(_floor_hour(closed_before - dt.timedelta(microseconds=1))))
        hour, ranges = dt.timedelta(hours=1), []
        if done is None:
            ranges.append((first, end))
        else:
            ranges += [(first, progress["emitted_from"] - hour), (done + hour, end)]
        ranges = [(a, b) for a, b in ranges if a <= b]
        if not ranges:
            return
        parts = []
        for start, stop in ranges:
            first_day = (start - dt.timedelta(seconds=1)).date()
            days = [first_day + dt.timedelta(days=i) for i in range((stop.date() - first_day).days + 1)]
            # Each output reads the columns it needs from the files.  Kept in memory, whole counts take far more bytes
            # than in a file, and a task would read all those of its share at once.
            parts.append((self.counts(days, batch_id), start, stop))
        outputs = [summaries_from_counts(*part) for part in parts]
        for name in OUTPUTS:
            rows = reduce(DataFrame.unionByName, [output[name] for output in outputs])
            rows.write.mode("overwrite").parquet(f"{self.output_path(name)}/batch_id={batch_id}")
        progress["emitted_from"] = _min(progress["emitted_from"], ranges[0][0])
        progress["emitted_through"] = _max(done, ranges[-1][1])

    def flush(self) -> None:
        """End of input: closes every remaining hour."""
        if not self._exists(self.progress_path):
            return
        last = self.spark.read.schema(PROGRESS_SCHEMA).parquet(self.progress_path).agg(F.max("batch_id")).first()[0]
        if last is None:
            return
        progress = dict(self.progress_before(last + 1))
        self.emit(last + 1, progress, closed_before=None)
        self._save(last + 1, progress)

    def read_output(self, name: str) -> DataFrame:
        """All hours emitted so far; an empty table before the first."""
        if not self._exists(self.output_path(name)):
            return self.spark.createDataFrame([], OUTPUTS[name])
        rows = self.spark.read.schema(f"{OUTPUTS[name]}, batch_id long").parquet(self.output_path(name))
        return rows.drop("batch_id")


def _max(a, b):
    return b if a is None else a if b is None else max(a, b)


def _min(a, b):
    return b if a is None else a if b is None else min(a, b)


def _floor_hour(t: dt.datetime) -> dt.datetime:
    return t.replace(minute=0, second=0, microsecond=0)


def summaries_from_counts(counts: DataFrame, start: dt.datetime, end: dt.datetime) -> dict[str, DataFrame]:
    """The four stream summaries of hours ``start``..``end`` from pre-aggregated counts."""
    lo, hi = H.ts_lit(start), H.ts_lit(end)
    first_day = (start - dt.timedelta(seconds=1)).date()
    visible = counts.where(F.col("day") >= F.lit(first_day)).where(F.col("day") <= F.lit(end.date()))
    window = visible.where(F.col("in_window") & (F.col("hour_end") >= lo) & (F.col("hour_end") <= hi))

    per_grid = window.groupBy("hour_end", "attempts").agg(F.sum("n").alias("total_count"))
    hourly = per_grid.groupBy("hour_end").agg(
        F.sum("total_count").cast("bigint").alias("results_last_hour"),
        F.count("attempts").alias("unique_results_last_hour"),
    )
    dist = window.groupBy("hour_end", "score").agg(F.sum("n").cast("bigint").alias("score_total_count"))
    top = S.rank_by_count(
        per_grid.select(
            C.hour_window_label("hour_end").alias("hour_window"),
            F.col("attempts").alias("result"),
            F.col("total_count").cast("bigint").alias("total_count"),
        ),
        "hour_window",
        5,
    )

    totals_rows = visible.where(F.col("vbucket").isNotNull())
    per_bucket = totals_rows.groupBy(F.col("vbucket").alias("hour_end")).agg(F.sum("n").alias("new_rows"))
    firsts = (
        totals_rows.groupBy("day", "attempts").agg(F.min("vbucket").alias("hour_end"))
        .groupBy("hour_end").agg(F.count(F.lit(1)).alias("new_grids"))
    )
    spine = counts.sparkSession.range(1).select(F.explode(F.sequence(lo, hi, C.one_hour())).alias("hour_end"))
    # Day totals need the hours of the first day before ``start`` too.
    day_start = H.ts_lit(dt.datetime.combine(first_day, dt.time()) + dt.timedelta(hours=1))
    totals_spine = counts.sparkSession.range(1).select(
        F.explode(F.sequence(F.least(day_start, lo), hi, C.one_hour())).alias("hour_end")
    )
    running = (
        totals_spine.join(per_bucket, "hour_end", "left")
        .join(firsts, "hour_end", "left")
        .select(
            "hour_end",
            S.running_day_total("new_rows").alias("results_total_count"),
            S.running_day_total("new_grids").alias("unique_results_total_count"),
        )
    )
    stats = (
        spine.join(hourly, "hour_end", "left")
        .join(running, "hour_end", "left")
        .select(
            C.hour_window_label("hour_end").alias("hour_window"),
            F.coalesce("results_last_hour", F.lit(0)).cast("bigint").alias("results_last_hour"),
            F.coalesce("unique_results_last_hour", F.lit(0)).cast("bigint").alias("unique_results_last_hour"),
            "results_total_count",
            "unique_results_total_count",
        )
    )
    return {
        "hourly_summaries": hourly.select("hour_end", "results_last_hour", "unique_results_last_hour"),
        "score_distribution": dist.select(
            C.hour_window_label("hour_end").alias("hour_window"), "score", "score_total_count"
        ),
        "top_grids": top.select("hour_window", "rank", "result", "total_count"),
        "hourly_stats": stats,
    }


def start_stream_summaries(raw: DataFrame, location: str, checkpoint: str, trigger: str | None = TRIGGER, shards: Sequence[str] = ()):
    """Starts the streaming summaries job over a stream of records; ``shards`` names the stream's shards."""
    state = StreamSummaries(raw.sparkSession, location, shards)
    writer = raw.writeStream.option("checkpointLocation", checkpoint).foreachBatch(state.process_batch)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start(), state


def run_stream_summaries(spark: SparkSession, data_dir: str, location: str | None = None,
                         max_files_per_trigger: int | None = None, name: str = tables.POST_RECORDS) -> StreamSummaries:
    """Runs the job over the records available now, then closes the remaining hours."""
    use_utc(spark)
    location = location or new_work_dir(spark, "stream_summaries")
    shards = [r[0] for r in tables.read_post_records(spark, data_dir, name).select("shard_id").distinct().collect()]
    raw = tables.stream_post_records(spark, data_dir, max_files_per_trigger, name)
    query, state = start_stream_summaries(raw, location, f"{location}/_checkpoint", None, shards)
    query.awaitTermination()
    state.flush()
    return state


def stream_hourly_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_stream_summaries(spark, data_dir).read_output("hourly_summaries")


def stream_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_stream_summaries(spark, data_dir).read_output("score_distribution")


def stream_top_grids_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_stream_summaries(spark, data_dir).read_output("top_grids")


def stream_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_stream_summaries(spark, data_dir).read_output("hourly_stats").select(*schemas.STATS_COLUMNS)
