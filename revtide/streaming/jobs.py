"""Streaming jobs over a folder of tables.

Each job reads one table of the folder as a file stream, processes every
micro-batch in ``foreachBatch`` against the tables of a ``TableStore`` and
writes its segments under names derived from the batch id. A restart with
the same output folder resumes from the stream checkpoint kept there: files
already processed are not read again, and a batch that was cut short is
replayed over its own segments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtide.operators import apply as P
from revtide.operators import capture as C
from revtide.operators.joins import narrow_to, only_registered, restrict_to
from revtide.operators.log import feed_lengths, heads
from revtide.operators.numbering import positions, seq_bucket
from revtide.plans.common import max_global_seq, store
from revtide.plans.push_jobs import run_push
from revtide.schema import CHECKPOINT_COLUMNS, NS, REVSTORE_COLUMNS
from revtide.sources.store import TableStore
from revtide.sources.tables import read_table


def _stream(spark: SparkSession, folder: str, name: str, max_files: int | None) -> DataFrame:
    """``<name>.parquet`` of ``folder`` as a file stream: a directory is read
    as it grows; a single file is picked out of the folder by name."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory():
        return r.parquet(path)
    return r.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _run(stream: DataFrame, st: TableStore, query: str, handle) -> None:
    q = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{st.out}/_streams/{query}")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def _segment(batch_id: int) -> str:
    return f"batch-{batch_id:09d}"


# ---------------------------------------------------------------- capture


def day_end(day_col: str = "batch_day") -> F.Column:
    """The last microsecond of a UTC day: the time stamped on its round."""
    return (F.col(day_col).cast("timestamp") + F.expr("INTERVAL 1 DAY")) - F.expr("INTERVAL 1 MICROSECOND")


def log_start(st: TableStore):
    """Heads, feed ends and greatest global_seq of the log as it was before
    the stream's first batch, computed once and kept in the store."""
    base = f"{st.out}/log_start"
    if not st.exists(f"{base}/max/_SUCCESS"):
        log = st.read_base("revstore")
        st.write("log_start/heads", heads(log))
        st.write("log_start/ends", feed_lengths(log))
        st.write("log_start/max", log.agg(F.coalesce(F.max("global_seq"), F.lit(0)).alias("m")))
    read = st.spark.read.parquet
    return read(f"{base}/heads"), read(f"{base}/ends"), int(read(f"{base}/max").collect()[0]["m"])


def log_state(st: TableStore, keys: DataFrame, seg: str):
    """Heads of ``keys``, feed ends and greatest global_seq of the log now.

    The start of the log is read from ``log_start``; only the segments the
    stream appended itself are added, so a micro-batch does not aggregate
    the whole log again.
    """
    start_heads, start_ends, start_max = log_start(st)
    own = st.read_segments("revstore", exclude=(seg,))
    cols = ["appid", "dbname", "id", "rev", "global_seq", "last_update"]
    cand = restrict_to(start_heads.select(*cols), keys, ["appid", "dbname", "id"])
    ends = start_ends
    top = start_max
    if own is not None:
        own_heads = heads(narrow_to(own.select(*cols), keys, ["appid", "dbname", "id"]))
        cand = cand.unionByName(restrict_to(own_heads, keys, ["appid", "dbname", "id"]))
        ends = ends.unionByName(feed_lengths(own)).groupBy(*NS).agg(F.sum("last_seq").alias("last_seq"))
        top = max(top, max_global_seq(own))
    return heads(cand), ends, top


def capture_batch(st: TableStore, app_dbs: DataFrame, rows: DataFrame, seg: str) -> None:
    """Capture rounds for one micro-batch: one round per UTC day of polled_at."""
    parsed = C.parse_updates(only_registered(rows, app_dbs)).withColumn("batch_day", F.to_date("polled_at"))
    parsed = st.write(f"parsed/{seg}", parsed)
    rejects = parsed.where(~F.col("valid")).select(*NS, "polled_at", "collection", "record", "reason")
    st.append("app_updates_rejects", rejects, seg)
    valid = parsed.where("valid")
    heads_now, lengths, top = log_state(st, valid.select("appid", "dbname", "id"), seg)
    minted, stuck = C.numberable(st.write(f"minted/{seg}", C.capture_rounds(valid, heads_now, "batch_day")))
    st.append("documents_rejects", stuck, seg)
    captured = C.number_new_revisions(minted, lengths, top, "batch_day")
    captured = st.append("capture_stream", captured, seg)
    st.append("revstore", captured.select(*REVSTORE_COLUMNS), seg)

    # A checkpoint per round and registered namespace at its feed end after
    # the round, unless that position already has one: the first round
    # checkpoints every namespace, later rounds those whose feed grew.
    first_day = parsed.agg(F.min("batch_day")).collect()[0][0]
    if first_day is None:
        return
    reg = app_dbs.select(*NS).distinct()
    ends = captured.groupBy(*NS, "batch_day").agg(F.max("seq").alias("seq"))
    first_round = (
        reg.join(ends.where(F.col("batch_day") == F.lit(first_day)), list(NS), "left")
        .join(lengths, list(NS), "left")
        .select(
            *NS, F.lit(first_day).alias("batch_day"),
            F.coalesce("seq", F.col("last_seq"), F.lit(0)).cast("bigint").alias("seq"),
        )
    )
    later = ends.where(F.col("batch_day") > F.lit(first_day)).join(reg, list(NS), "left_semi")
    ck = first_round.unionByName(later).withColumn("checkpoint_ts", day_end())
    ck = ck.groupBy(*NS, "seq").agg(F.min("checkpoint_ts").alias("checkpoint_ts"))
    existing = st.read("checkpoints", exclude=(seg,)).select(*NS, "seq")
    st.append("checkpoints", ck.join(existing, [*NS, "seq"], "left_anti").select(*CHECKPOINT_COLUMNS), seg)


def _collect(spark: SparkSession, folder: str, name: str, st: TableStore, max_files: int | None) -> DataFrame | None:
    """All rows of table ``name`` that arrived in this run and earlier ones."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        st.append(f"arrived_{name}", batch, _segment(batch_id))

    _run(_stream(spark, folder, name, max_files), st, name, handle)
    return st.read_segments(f"arrived_{name}")


CAPTURE_STREAM_SCHEMA = (
    "appid string, dbname string, id string, batch_day date, change string, generation bigint, rev string, last_update timestamp, seq bigint"
)


def _open_rows(st: TableStore, name: str, done: str | None, arrived: list[str]) -> DataFrame | None:
    """Rows of ``name`` that run ``done`` left waiting and those of the newly ``arrived`` folders."""
    waiting = [f"{st.out}/waiting_{name}/{done}"] if done else []
    return st.spark.read.parquet(*waiting, *arrived) if waiting or arrived else None


def settle_run(st: TableStore, name: str, runs: str, last_complete, split, handle) -> bool:
    """Handle what has arrived of table ``name`` since the last finished run;
    False when it finishes a run that was cut short, so that newer rows are
    still to come.

    ``last_complete(rows)`` is the point (a whole number) up to which rows have
    arrived in full, or None when there are no rows. ``split(rows, point)``
    gives the rows to ``handle`` now and those that wait for the next run. What
    a run reads is fixed in table ``runs`` before it writes anything. A replay
    therefore writes the same output, whatever has arrived since.
    """
    started = st.segments(runs)
    finished = [r for r in started if st.exists(f"{st.out}/waiting_{name}/{r.rsplit('/', 1)[-1]}/_SUCCESS")]
    label = f"run-{len(finished):06d}"
    before = finished[-1].rsplit("/", 1)[-1] if finished else None
    seen = st.spark.read.parquet(finished[-1]).first().batches if finished else 0
    arrived = st.segments(f"arrived_{name}")
    plan = f"{st.out}/{runs}/segments/{label}"
    replay = st.exists(f"{plan}/_SUCCESS")
    if replay:
        batches, point = st.spark.read.parquet(plan).first()
    else:
        rows = _open_rows(st, name, before, arrived[seen:])
        point = last_complete(rows) if rows is not None else None
        if point is None:
            return True
        batches = len(arrived)
        st.append(runs, st.spark.createDataFrame([(batches, point)], "batches int, point bigint"), label)
    ready, waiting = split(_open_rows(st, name, before, arrived[seen:batches]), point)
    handle(ready, label)
    st.write(f"waiting_{name}/{label}", waiting)
    return not replay


def capture_run(st: TableStore, app_dbs: DataFrame, input_complete: bool) -> bool:
    """Capture the days of polls that are complete (see ``settle_run``)."""
    day = F.unix_date(F.to_date("polled_at"))

    def last_complete(rows: DataFrame) -> int | None:
        newest = rows.agg(F.max(day)).first()[0]
        return newest if newest is None or input_complete else newest - 1

    def split(rows: DataFrame, last_day: int) -> tuple[DataFrame, DataFrame]:
        return rows.where(day <= last_day), rows.where(day > last_day)

    return settle_run(
        st, "app_updates", "capture_runs", last_complete, split, lambda rows, label: capture_batch(st, app_dbs, rows, label)
    )


def capture_changes_stream(
    spark: SparkSession, folder: str, out: str | None = None,
    max_files: int | None = None, input_complete: bool = True,
) -> DataFrame:
    """Continuous capture of app_updates, one round per UTC day of polled_at.

    A round needs all rows of its day, and rows may arrive in any order. So
    micro-batches only land their rows, and each run ends with the rounds of
    the days that arrived since the last one. Without ``input_complete`` the
    newest day waits for the next run.

    Revisions and feed positions are published once and never change. Rows
    that arrive after their day's round make another round of that day, after
    all earlier ones. A run reads the new rows, the heads from before the
    stream and the revisions that the stream added, not the rows of earlier runs.
    """
    st = store(spark, folder, "capture_changes_stream", out)
    _collect(spark, folder, "app_updates", st, max_files)
    app_dbs = read_table(spark, folder, "app_dbs")
    while not capture_run(st, app_dbs, input_complete):
        pass
    if not st.segments("capture_stream"):
        return spark.createDataFrame([], CAPTURE_STREAM_SCHEMA)
    cols = ["appid", "dbname", "id", "batch_day", "change", "generation", "rev", "last_update", "seq"]
    return st.read("capture_stream").select(*cols)


# ------------------------------------------------------------------- feed


def number_feed_batch(st: TableStore, rows: DataFrame, seg: str) -> None:
    """Give one micro-batch of log rows their feed positions.

    Positions continue from each namespace's end after the earlier batches,
    kept in the small ``feed_ends`` table (one segment per batch). The log
    is appended in global_seq order, so a batch's rows come after every
    earlier batch's rows of the same namespace.
    """
    if [s for s in st.segments("feed_ends") if not s.endswith(seg)]:
        ends = st.read("feed_ends", exclude=(seg,)).groupBy(*NS).agg(
            F.max("last_seq").alias("last_seq"), F.max("last_global_seq").alias("last_global_seq")
        )
        late = rows.join(ends, list(NS)).where("global_seq <= last_global_seq").select(*NS, "global_seq").first()
        if late is not None:
            raise ValueError(
                f"revision {late.global_seq} of {late.appid}/{late.dbname} arrived after later ones got their feed "
                "positions; append log files in global_seq order and read whole appends (max_files=None)"
            )
        ends = ends.drop("last_global_seq")
    else:
        ends = None
    numbered = positions(rows, list(NS), ["global_seq", "id", "rev"], seq_bucket("global_seq"), name="_n")
    if ends is not None:
        numbered = numbered.join(ends, list(NS), "left")
        seq = F.coalesce("last_seq", F.lit(0)) + F.col("_n")
    else:
        seq = F.col("_n")
    out = numbered.select(*NS, "id", "rev", "global_seq", seq.cast("bigint").alias("seq"))
    out = st.append("changes_feed", out, seg)
    st.append("feed_ends", out.groupBy(*NS).agg(F.max("seq").alias("last_seq"), F.max("global_seq").alias("last_global_seq")), seg)


def changes_feed_stream(spark: SparkSession, folder: str, out: str | None = None, max_files: int | None = None) -> DataFrame:
    """Continuous change feed: every logged revision with its feed position."""
    st = store(spark, folder, "changes_feed_stream", out)

    def handle(batch: DataFrame, batch_id: int) -> None:
        number_feed_batch(st, batch, _segment(batch_id))

    _run(_stream(spark, folder, "revstore", max_files), st, "feed", handle)
    if not st.segments("changes_feed"):
        return spark.createDataFrame(
            [], "appid string, dbname string, id string, rev string, global_seq bigint, seq bigint"
        )
    return st.read("changes_feed")


# ------------------------------------------------------------------- push


PUSH_STREAM_SCHEMA = (
    "session_id bigint, request_no int, appid string, dbname string, id string, rev string, generation bigint, outcome string, route string"
)

# Time after which no more rows of a request are expected, in microseconds.
REQUEST_WAIT = 3_600_000_000


def push_run(st: TableStore, app_dbs: DataFrame, input_complete: bool) -> bool:
    """Apply the request batches that are complete (see ``settle_run``)."""
    received, batch = F.unix_micros("received_at"), ["session_id", "request_no"]

    def last_complete(rows: DataFrame) -> int | None:
        newest = rows.agg(F.max(received)).first()[0]
        return newest if newest is None or input_complete else newest - REQUEST_WAIT

    def split(rows: DataFrame, point: int) -> tuple[DataFrame, DataFrame]:
        still_open = rows.where(received > point).select(*batch).distinct()
        return rows.join(still_open, batch, "left_anti"), rows.join(still_open, batch, "left_semi")

    def handle(rows: DataFrame, label: str) -> None:
        run_push(st, rows.select(*P.PUSH_COLUMNS), app_dbs, label)

    return settle_run(st, "bulk_docs", "push_runs", last_complete, split, handle)


def apply_pushed_docs_stream(
    spark: SparkSession, folder: str, out: str | None = None,
    max_files: int | None = None, input_complete: bool = True,
) -> DataFrame:
    """Continuous apply of bulk_docs, request batches in arrival order.

    The rows of a request batch may arrive in several files and runs. So
    micro-batches only land their rows, and each run ends by applying the
    batches that arrived since the last one, all at once. Without
    ``input_complete`` a batch waits for a later run until an hour of newer
    pushes has arrived.

    Logged revisions, their positions and reported outcomes never change, and
    no run reads pushes that an earlier one applied. Rows that arrive after
    their batch was applied are applied as a batch of their own, after all
    earlier ones; a retry that comes so late changes nothing and is reported as
    known.
    """
    st = store(spark, folder, "apply_pushed_docs_stream", out)
    _collect(spark, folder, "bulk_docs", st, max_files)
    app_dbs = read_table(spark, folder, "app_dbs")
    while not push_run(st, app_dbs, input_complete):
        pass
    outcomes = st.read_segments("push_outcomes")
    return spark.createDataFrame([], PUSH_STREAM_SCHEMA) if outcomes is None else outcomes
