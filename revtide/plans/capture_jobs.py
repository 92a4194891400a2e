"""Capture jobs: polled records to revisions, checkpoints and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtide.functions import records as R
from revtide.operators import audit as A
from revtide.operators import capture as C
from revtide.operators.joins import only_registered, with_registered_flag
from revtide.operators.log import feed_lengths, heads
from revtide.operators.numbering import positions, with_sorted_part
from revtide.plans.common import BATCH_TS, Tables, max_global_seq, store, ts
from revtide.schema import CHECKPOINT_COLUMNS, KEY, NS, REVSTORE_COLUMNS
from revtide.sources.store import TableStore

CAPTURE_COLUMNS = ("appid", "dbname", "id", "change", "generation", "rev", "last_update", "seq")
# Late rows within this many seconds before a cursor are read again by an
# incremental capture.
INCREMENTAL_LOOKBACK_SECONDS = 3600


def _segment(st: TableStore, name: str, label: str) -> str:
    return f"{len(st.segments(name)):06d}-{label}"


def new_checkpoints(app_dbs: DataFrame, log: DataFrame, checkpoints: DataFrame, batch_ts) -> DataFrame:
    """(namespace, last_seq, batch_ts) for registered namespaces whose current
    feed end has no checkpoint yet."""
    reg = app_dbs.select(*NS).distinct()
    ends = reg.join(feed_lengths(log), list(NS), "left").select(
        *NS, F.coalesce("last_seq", F.lit(0)).cast("bigint").alias("seq")
    )
    fresh = ends.join(checkpoints.select(*NS, "seq"), [*NS, "seq"], "left_anti")
    return fresh.withColumn("checkpoint_ts", batch_ts).select(*CHECKPOINT_COLUMNS)


PARSED_COLUMNS = ("appid", "dbname", "polled_at", "collection", "record", "id", "last_update", "valid", "reason")


def quarantine_polls(st: TableStore, parsed: DataFrame, label: str) -> None:
    """Add the invalid ones of ``parsed`` polled rows that the quarantine lacks."""
    rejects = parsed.where(~F.col("valid")).select(*NS, "polled_at", "collection", "record", "reason")
    held = st.read_segments("app_updates_rejects")
    if held is not None:  # rows read again after a lookback are quarantined already
        same = [rejects[c].eqNullSafe(held[c]) for c in rejects.columns]
        rejects = rejects.join(held, same, "left_anti")
    st.append("app_updates_rejects", rejects, _segment(st, "app_updates_rejects", label))


def run_capture(
    st: TableStore, app_dbs: DataFrame, parsed: DataFrame, batch_ts, label: str, by: str = "arrival"
) -> DataFrame:
    """One capture round over parsed, registered polled rows.

    Invalid rows and documents that can't get a next revision go to
    quarantine tables, new revisions are appended to
    the log and a checkpoint is recorded for every registered namespace
    whose feed end is new. The parsed rows and the minted revisions are
    written once and read back, so the JSON is parsed once and the minted
    set is not recomputed by the steps that number it. Returns the round's
    new revisions.
    """
    parsed = st.write(f"parsed/{label}", parsed.select(*PARSED_COLUMNS))
    quarantine_polls(st, parsed, label)
    log = st.read("revstore")
    minted, stuck = C.numberable(st.write(f"minted/{label}", C.capture_minted(parsed.where("valid"), log, by)))
    st.append("documents_rejects", stuck, _segment(st, "documents_rejects", label))
    captured = C.number_new_revisions(minted, feed_lengths(log), max_global_seq(log))
    captured = st.append("capture_rounds", captured, _segment(st, "capture_rounds", label))
    st.append("revstore", captured.select(*REVSTORE_COLUMNS), _segment(st, "revstore", label))
    ck = new_checkpoints(app_dbs, st.read("revstore"), st.read("checkpoints"), batch_ts)
    st.append("checkpoints", ck, _segment(st, "checkpoints", label))
    return captured.select(*CAPTURE_COLUMNS)


def capture_changes(spark: SparkSession, folder: str, out: str | None = None, by: str = "arrival") -> DataFrame:
    """Capture every polled row of a registered namespace as one round.

    With ``by='winner'`` new revisions build on each document's greatest
    revision instead of its latest; use it for logs that are replicated."""
    t = Tables(spark, folder)
    st = store(spark, folder, "capture_changes", out)
    parsed = C.parse_updates(only_registered(t.app_updates, t.app_dbs))
    return run_capture(st, t.app_dbs, parsed, ts(BATCH_TS), "capture", by)


def capture_incremental(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """A capture round over records changed after each namespace's cursor,
    less a lookback for late rows."""
    t = Tables(spark, folder)
    st = store(spark, folder, "capture_incremental", out)
    parsed = C.parse_updates(only_registered(t.app_updates, t.app_dbs))
    recent = C.updated_since(
        parsed.where("valid"), st.read("checkpoints"), lookback_seconds=INCREMENTAL_LOOKBACK_SECONDS
    ).drop("cursor")
    scope = recent.unionByName(parsed.where(~F.col("valid")))
    return run_capture(st, t.app_dbs, scope, ts(BATCH_TS), "incremental")


def ingest_app_updates(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed change rows from distinct polled rows; invalid ones are quarantined."""
    t = Tables(spark, folder)
    st = store(spark, folder, "ingest_app_updates", out)
    parsed = C.parse_updates(t.app_updates.distinct())
    rejects = parsed.where(~F.col("valid")).select(*NS, "polled_at", "collection", "record", "reason")
    st.write("app_updates_rejects", rejects)
    body = R.to_json_text(R.without_members(R.as_member_map("record"), names=("id", "last_update")))
    typed = with_registered_flag(parsed.where("valid"), t.app_dbs).select(
        *NS, "polled_at", "collection", "id", "last_update", body.alias("doc"), "registered"
    )
    return st.write("app_changes", typed)


def normalize_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """The parsed change time of every polled record that is a JSON object."""
    return C.normalize_timestamps(Tables(spark, folder).app_updates)


def dedupe_source(spark: SparkSession, folder: str) -> DataFrame:
    """The latest valid polled record of every document, with its number of polls."""
    d = C.dedupe_source(C.valid_updates(Tables(spark, folder).app_updates))
    return d.select(*KEY, "last_update", "polled_at", "polls")


def detect_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every application row labelled new, changed or unchanged against its head."""
    t = Tables(spark, folder)
    return C.detect_changes(t.app_rows, heads(t.revstore))


def mint_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """The next revision of every document with a new or changed application row."""
    t = Tables(spark, folder)
    return C.mint_revisions(t.app_rows, heads(t.revstore))


def updated_since(spark: SparkSession, folder: str) -> DataFrame:
    """Application rows changed after their namespace's latest checkpoint time."""
    t = Tables(spark, folder)
    return C.updated_since(t.app_rows, t.checkpoints).select(
        *NS, "collection", "id", "last_update", "doc", "cursor"
    )


def checkpoint_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest checkpoint at or before every feed request's since."""
    t = Tables(spark, folder)
    return C.checkpoint_as_of(t.feed_requests, t.checkpoints)


def late_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Valid polled records at or before the checkpoint time in force when they were polled."""
    t = Tables(spark, folder)
    return C.late_updates(C.valid_updates(t.app_updates), t.checkpoints)


def record_checkpoints(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Record every registered namespace's feed end; return the checkpoints table."""
    t = Tables(spark, folder)
    st = store(spark, folder, "record_checkpoints", out)
    ck = new_checkpoints(t.app_dbs, st.read("revstore"), st.read("checkpoints"), ts(BATCH_TS))
    st.append("checkpoints", ck, _segment(st, "checkpoints", "record"))
    return st.read("checkpoints").select(*CHECKPOINT_COLUMNS)


def new_offered_revisions(offered: DataFrame, log: DataFrame) -> DataFrame:
    """Distinct offered (KEY, rev) pairs that the log lacks."""
    from revtide.operators.lookup import known_pairs

    pairs = (
        offered.where(F.col("id").isNotNull())
        .select(*KEY, F.explode("revs").alias("rev"))
        .where(F.col("rev").isNotNull())
        .distinct()
    )
    return pairs.join(known_pairs(pairs, log), [*KEY, "rev"], "left_anti")


def append_revisions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Append offered revisions the log lacks, numbered after every existing
    row in (appid, dbname, id, rev) order; return the log after the append."""
    t = Tables(spark, folder)
    st = store(spark, folder, "append_revisions", out)
    log = st.read("revstore")
    order = [*KEY, "rev"]
    fresh = st.write("new_offers", with_sorted_part(new_offered_revisions(t.revs_diff_requests, log), order))
    new = positions(fresh, [], order, F.col("part"), name="_n").select(
        *order,
        (F.lit(max_global_seq(log)) + F.col("_n")).cast("bigint").alias("global_seq"),
        ts(BATCH_TS).alias("last_update"),
    )
    st.append("revstore", new, _segment(st, "revstore", "offers"))
    return st.read("revstore").select(*REVSTORE_COLUMNS)


def pending_changes_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per registered namespace: documents the next capture would add as new or changed, or leave, and invalid polls."""
    t = Tables(spark, folder)
    return A.pending_changes_summary(C.parse_updates(t.app_updates), t.revstore, t.app_dbs)


def repeated_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents polled more than once, with their distinct versions and exact repeats."""
    return A.repeated_updates(C.valid_updates(Tables(spark, folder).app_updates))


def capture_delay_by_namespace(spark: SparkSession, folder: str) -> DataFrame:
    """Delay between a change and the poll that saw it, per namespace."""
    return A.capture_delay_by_namespace(C.valid_updates(Tables(spark, folder).app_updates))


def approx_capture_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of capture delay per namespace."""
    return A.approx_capture_delay_quantiles(C.valid_updates(Tables(spark, folder).app_updates))


def approx_hot_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents making up at least 1% of their namespace's valid polls, with their poll counts."""
    return A.hot_polled_documents(C.valid_updates(Tables(spark, folder).app_updates), 0.01)


# Start of the change set merged by union_collections.
UNION_SINCE = "2025-03-15T00:00:00Z"


def union_collections(spark: SparkSession, folder: str) -> DataFrame:
    """Application rows changed after a fixed time as one change set of JSON records tagged with their collection."""
    return C.union_collections(Tables(spark, folder).app_rows, ts(UNION_SINCE))
