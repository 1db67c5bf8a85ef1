"""Daily issue counts and persistent issues, kept current over a log stream.

An interval is anchored at the account's first hit of the issue over the
whole input, and a late line may move that anchor earlier and shift every
interval of the account, so kept matches cannot be final per micro-batch.
The stream keeps its state in tables below ``state_dir``:

* ``messages/undated=<bool>/batch_id=<n>``: every match with its text, written
  where it was found and never shuffled;
* ``matches/part=<k>/batch_id=<n>``: the matches without text, collapsed to one
  row per account, issue and instant with the lowest and highest signature
  count among its messages, split into parts by a hash of (account, issue);
* ``anchors/batch_id=<n>``: the (account, issue) pairs that batch ``n`` met
  first or moved, with their anchor ``t0``.  Anchors only move earlier, so a
  key's anchor is its least ``t0`` over all batches;
* ``kept/dt_trunc=<day>/part=<k>``: the kept match of every interval, by UTC
  day and part.  An account keeps at most one match per issue and interval, so
  no account can fill a folder.

The count of an instant is that of its smallest text.  Text is therefore read
again only where an instant's messages differ in their counts, whichever
batches brought them.

The daily counts are written as one small snapshot per batch,
``<daily_dir>/batch_id=<n>``: the touched days recounted, the other days
carried over from the snapshot before.  Readers take the newest finished one.

Each micro-batch sorts its keys into three kinds.  For keys whose anchor
does not move, the new lines fall into the existing intervals and each
touched interval keeps the smaller of its old kept match and the new
candidates.  Keys whose anchor moves earlier are recounted from their own
history, read from the parts that hold them, skipping files older than
the earliest new anchor.  New keys are counted from the
batch.  Only the days and parts these intervals touch are rewritten (by
dynamic partition overwrite), so the work of a batch follows the days and
keys it touches rather than the whole history.
Lines are late by days at most, so the touched days are recent.  Replaying
a batch reads the anchors of the batch before it and takes minima again, so
nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railpulse.functions.time import utc_day
from railpulse.operators.events import match_issues
from railpulse.plans.issues import (
    THROTTLE_SECONDS,
    collapse_matches,
    count_instants,
    daily_counts_of,
    lines_of_ties,
    persistent_issues,
)
from railpulse.session import partition_values, path_exists, work_root
from railpulse.sources.logs import RAW_LOG_SCHEMA, parse_log_times
from railpulse.sources.sinks import overwrite_partitions, write_parquet

KEY = ["user_id", "issue_name"]
# A day of kept matches is split into so many folders; raise it with the size of a day.
STATE_PARTS = 4
MESSAGE_SCHEMA = ("user_id bigint, issue_name string, dt timestamp, logs string, "
                  "num_occurrence int, undated boolean, batch_id bigint")
STORE_SCHEMA = ("user_id bigint, issue_name string, dt timestamp, low int, high int, "
                "part int, batch_id bigint")
ANCHOR_SCHEMA = "user_id bigint, issue_name string, t0 timestamp, batch_id bigint"
KEPT_SCHEMA = ("user_id bigint, issue_name string, bucket int, dt timestamp, low int, "
               "high int, dt_trunc date, part int")
DAILY_SNAPSHOT_SCHEMA = "issue_name string, dt_trunc date, sum bigint"
KEPT_COLUMNS = ["user_id", "issue_name", "bucket", "dt", "low", "high"]


def read_log_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1,
                    names: str = "*") -> DataFrame:
    """Raw log files as a stream under the declared schema, oldest files first.

    Only files whose name fits the glob ``names`` are taken.
    """
    return (spark.readStream.schema(RAW_LOG_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch).option("pathGlobFilter", names)
            .parquet(source_dir))


def key_part(parts: int = STATE_PARTS) -> Column:
    """The state part of an (account, issue) key."""
    return F.pmod(F.xxhash64("user_id", "issue_name"), F.lit(parts)).cast("int")


def match_instants(matches: DataFrame) -> DataFrame:
    """One row per account, issue and instant, without text: the lowest and highest count."""
    return matches.groupBy(*KEY, "dt").agg(
        F.min("num_occurrence").alias("low"), F.max("num_occurrence").alias("high"))


def _bucket(seconds: int) -> Column:
    return F.floor((F.unix_seconds("dt") - F.unix_seconds("t0")) / F.lit(seconds)).cast("int")


def _min_per_bucket(rows: DataFrame) -> DataFrame:
    """The kept match of every (key, bucket): the earliest time, with the lowest and
    highest count of all rows of that time."""
    first = F.min(F.struct("dt", "low"))
    highest = F.min(F.struct("dt", (-F.col("high")).alias("_high")))
    return (rows.groupBy(*KEY, "bucket").agg(first.alias("_first"), highest.alias("_highest"))
            .select(*KEY, "bucket", "_first.dt", "_first.low", (-F.col("_highest._high")).alias("high")))


def _kept_from(rows: DataFrame, seconds: int) -> DataFrame:
    """Kept matches of rows that carry their key's anchor ``t0``."""
    return _min_per_bucket(rows.withColumn("bucket", _bucket(seconds)))


def _null_safe(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    cond = None
    for c in cols:
        eq = left[c].eqNullSafe(right[c])
        cond = eq if cond is None else cond & eq
    return cond


def _day_of_second(seconds_col: Column) -> Column:
    return F.date_from_unix_date(F.floor(seconds_col / F.lit(86400)).cast("int"))


def _in_days(col: str, days: list) -> Column:
    """Whether ``col`` is one of ``days`` (None standing for the null day); never null."""
    known = [d for d in days if d is not None]
    cond = F.coalesce(F.col(col).isin(known), F.lit(False)) if known else F.lit(False)
    return cond | F.col(col).isNull() if None in days else cond


class IssueStreamState:
    """Paths and step functions of the stream's state tables."""

    def __init__(self, state_dir: str, daily_dir: str, parts: int = STATE_PARTS,
                 seconds: int = THROTTLE_SECONDS):
        self.state_dir = state_dir
        self.daily_dir = daily_dir
        self.parts = parts
        self.seconds = seconds

    @property
    def messages_dir(self) -> str:
        return f"{self.state_dir}/messages"

    @property
    def matches_dir(self) -> str:
        return f"{self.state_dir}/matches"

    @property
    def anchors_dir(self) -> str:
        return f"{self.state_dir}/anchors"

    @property
    def kept_dir(self) -> str:
        return f"{self.state_dir}/kept"

    def _anchors_before(self, spark: SparkSession, batch_id: int, keys: DataFrame) -> DataFrame:
        """The anchors that ``keys`` had before the batch; a key not yet met has no row."""
        if not path_exists(spark, self.anchors_dir):
            return spark.createDataFrame([], ANCHOR_SCHEMA).drop("batch_id")
        stored = spark.read.schema(ANCHOR_SCHEMA).parquet(self.anchors_dir)
        return (stored.where(F.col("batch_id") < batch_id).join(keys, KEY, "left_semi")
                .groupBy(*KEY).agg(F.min("t0").alias("t0")))

    def _kept_on(self, spark: SparkSession, days: list) -> DataFrame:
        if not path_exists(spark, self.kept_dir):
            return spark.createDataFrame([], KEPT_SCHEMA)
        kept = spark.read.schema(KEPT_SCHEMA).parquet(self.kept_dir)
        return kept.where(_in_days("dt_trunc", days) & F.col("user_id").isNotNull())

    def _messages(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.messages_dir)

    def _counted(self, kept: DataFrame) -> DataFrame:
        """Kept matches with their counts.

        Messages are read only if those of some kept time differ in their counts, and
        then only from the files that reach into the span of such times.
        """
        ties = kept.where(F.col("low") < F.col("high")).agg(
            F.count_if(F.col("dt").isNull()).alias("undated"),
            F.unix_micros(F.min("dt")).alias("since"), F.unix_micros(F.max("dt")).alias("until")).first()
        messages = self._messages(kept.sparkSession)
        dated = messages.where(~F.col("undated") & F.col("dt").between(
            F.timestamp_micros(F.lit(ties.since).cast("bigint")),
            F.timestamp_micros(F.lit(ties.until).cast("bigint"))))
        undated = messages.where(F.col("undated") & F.lit(ties.undated > 0))
        lines = lines_of_ties(kept, dated.unionByName(undated))
        return count_instants(kept, collapse_matches(lines))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        work_root(spark)
        seconds = self.seconds
        # Text is written once, from where the match was found; all further steps go without.
        (batch.where(F.col("user_id").isNotNull())
         .select(*KEY, "dt", "logs", "num_occurrence", F.col("dt").isNull().alias("undated"),
                 F.lit(batch_id).alias("batch_id"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("compression", "zstd").partitionBy("undated", "batch_id").parquet(self.messages_dir))
        found = self._messages(spark).where(F.col("batch_id") == batch_id)
        rows = (match_instants(found).withColumn("part", key_part(self.parts))
                .checkpoint(eager=True))
        if rows.isEmpty():
            return
        # Dynamic overwrite replaces exactly this batch's folders on a replay.  Ranges
        # give each part few files and split the part of a busy key by time.
        (rows.withColumn("batch_id", F.lit(batch_id))
         .repartitionByRange("part", "dt").sortWithinPartitions("part", "dt")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("part", "batch_id").parquet(self.matches_dir))

        # Classify the batch's keys against their anchors before it.
        firsts = rows.groupBy(*KEY, "part").agg(F.min("dt").alias("_bmin")).checkpoint(eager=True)
        previous = self._anchors_before(spark, batch_id, firsts).withColumn("_seen", F.lit(True))
        moved = (F.col("_bmin").isNotNull()
                 & (F.col("t0").isNull() | (F.col("_bmin") < F.col("t0"))))
        keys = (firsts.join(previous, KEY, "left")
                .withColumn("_kind", F.when(F.col("_seen").isNull(), "new")
                            .when(moved, "moved").otherwise("same"))
                .withColumn("_t0", F.least("t0", "_bmin")).checkpoint(eager=True))
        (keys.where(F.col("_kind") != "same").select(*KEY, F.col("_t0").alias("t0"))
         .write.mode("overwrite").parquet(f"{self.anchors_dir}/batch_id={batch_id}"))

        # Keys whose anchor stays: candidates for the touched intervals.
        same = keys.where(F.col("_kind") == "same").select(*KEY, "t0")
        candidates = _kept_from(rows.join(same, KEY), seconds)
        touched = (candidates.join(same, KEY).select(
            *KEY, "bucket",
            (F.unix_seconds("t0") + F.col("bucket") * F.lit(seconds)).alias("_start")))
        part = key_part(self.parts).alias("part")
        touched_cells = touched.select(_day_of_second(F.col("_start")).alias("d"), part).unionByName(
            touched.select(_day_of_second(F.col("_start") + F.lit(seconds - 1)).alias("d"), part))

        # Keys whose anchor moves: recount from their whole history.
        moved_keys = (keys.where(F.col("_kind") == "moved")
                      .select(*KEY, "part", F.col("_t0").alias("t0")))
        moved_parts = moved_keys.groupBy("part").agg(
            F.min(F.unix_micros("t0")).alias("since")).collect()
        if moved_parts:
            # Every row of a key lies at or after its anchor (or has no time), so only
            # the moved keys' parts are listed, and the time filter reaches the Parquet
            # reader, whose min/max statistics skip files older than the earliest anchor.
            since = min((r.since for r in moved_parts if r.since is not None), default=None)
            recent = F.col("dt").isNull()
            if since is not None:
                recent = recent | (F.col("dt") >= F.timestamp_micros(F.lit(since)))
            history = (spark.read.option("basePath", self.matches_dir).schema(STORE_SCHEMA)
                       .parquet(*[f"{self.matches_dir}/part={r.part}" for r in moved_parts])
                       .where(recent).drop("batch_id", "part")
                       .join(moved_keys.drop("part"), KEY))
        else:
            history = spark.createDataFrame([], "user_id bigint, issue_name string, dt timestamp, "
                                                "low int, high int, t0 timestamp")
        recounted = _kept_from(history, seconds)
        history_cells = history.select(utc_day("dt").alias("d"), part)

        # New keys: counted from the batch alone.
        new_keys = keys.where(F.col("_kind") == "new").select(*KEY, F.col("_t0").alias("t0"))
        fresh = _kept_from(rows.join(new_keys, KEY), seconds)
        fresh_cells = fresh.select(utc_day("dt").alias("d"), part)

        cells = [(r.d, r.part) for r in touched_cells.unionByName(history_cells)
                 .unionByName(fresh_cells).distinct().collect()]
        if not cells:
            return
        days = list({d for d, _ in cells})
        # One row per touched day and part: a bounded broadcast.
        cell = spark.createDataFrame(cells, "_day date, _part int")
        old = self._kept_on(spark, days).join(
            F.broadcast(cell), F.col("dt_trunc").eqNullSafe(F.col("_day"))
            & (F.col("part") == F.col("_part")), "left_semi")
        replaced_keys = keys.where(F.col("_kind") != "same").select(*KEY)
        kept_old = old.join(replaced_keys, KEY, "left_anti")
        in_touched = _null_safe(kept_old, touched, [*KEY, "bucket"])
        unchanged = kept_old.join(touched, in_touched, "left_anti")
        merged = _min_per_bucket(
            kept_old.join(touched, in_touched, "left_semi").select(*KEPT_COLUMNS)
            .unionByName(candidates))
        content = (unchanged.select(*KEPT_COLUMNS).unionByName(merged).unionByName(recounted)
                   .unionByName(fresh).withColumn("dt_trunc", utc_day("dt"))
                   .withColumn("part", part))
        # One empty marker row per touched folder, so one left without rows is rewritten too.
        markers = cell.select(F.col("_day").alias("dt_trunc"), F.col("_part").alias("part"))
        # The content is read from the folders it replaces, so it is stored first.
        content = content.unionByName(markers, allowMissingColumns=True).checkpoint(eager=True)
        overwrite_partitions(content, self.kept_dir, "dt_trunc", "part")

        touched_daily = daily_counts_of(self._counted(self._kept_on(spark, days)))
        untouched = latest_daily(spark, self.daily_dir, before=batch_id).where(
            ~_in_days("dt_trunc", days))
        (untouched.unionByName(touched_daily).coalesce(1).write.mode("overwrite")
         .parquet(f"{self.daily_dir}/batch_id={batch_id}"))


def latest_daily(spark: SparkSession, daily_dir: str, before: int | None = None) -> DataFrame:
    """The newest finished daily snapshot (of a batch before ``before``, if given)."""
    versions = sorted((int(v) for v in partition_values(spark, daily_dir, "batch_id")
                       if before is None or int(v) < before), reverse=True)
    for version in versions:
        path = f"{daily_dir}/batch_id={version}"
        if path_exists(spark, f"{path}/_SUCCESS"):
            return spark.read.schema(DAILY_SNAPSHOT_SCHEMA).parquet(path)
    return spark.createDataFrame([], DAILY_SNAPSHOT_SCHEMA)


def start_issue_count_stream(spark: SparkSession, raw_logs: DataFrame, catalog: DataFrame,
                             state_dir: str, daily_dir: str, checkpoint_dir: str,
                             available_now: bool = True, parts: int = STATE_PARTS,
                             seconds: int = THROTTLE_SECONDS) -> StreamingQuery:
    """Starts the stream: match each micro-batch against the static catalog
    (broadcast after its size check) and fold it into the state tables.

    Only small lists reach the driver: the touched days by part, and the state
    parts of keys whose anchor moved.
    """
    state = IssueStreamState(state_dir, daily_dir, parts, seconds)
    matches = match_issues(parse_log_times(raw_logs), catalog)
    writer = (matches.writeStream.foreachBatch(state.process)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_issue_counts(spark: SparkSession, daily_dir: str) -> DataFrame:
    """The daily counts after the last committed micro-batch."""
    return latest_daily(spark, daily_dir)


def current_persistent_issues(spark: SparkSession, daily_dir: str) -> DataFrame:
    """Issues persisting in the daily top three, from the current daily dataset."""
    return persistent_issues(current_issue_counts(spark, daily_dir))


def run_log_delivery(spark: SparkSession, logs: DataFrame, catalog: DataFrame, state_dir: str,
                     daily_dir: str, critical_path: str, delivery: int) -> DataFrame:
    """Folds one delivery of typed log lines into the stored state, as the daily log job.

    ``delivery`` numbers the deliveries upwards; running one again changes nothing.
    Only accounts with new lines are recounted and only the days they can change
    rewritten.  The issues persisting over the whole daily dataset then replace
    ``critical_path``.  Returns the daily dataset.
    """
    IssueStreamState(state_dir, daily_dir).process(match_issues(logs, catalog), delivery)
    write_parquet(current_persistent_issues(spark, daily_dir), critical_path)
    return current_issue_counts(spark, daily_dir)
