"""Append-only and snapshot tables on any Hadoop-compatible file system.

The revision log, the checkpoints and the local documents only ever grow, so
an append writes one new segment directory next to the table's existing
data. A segment is named by the caller (a round, a batch id) and written with
overwrite, so replaying the same step rewrites the same segment instead of
adding a second copy. Readers see the base data plus every segment written so far.

Documents of the application table are replaced: its rows are kept in parts
by a hash of their document, and a change writes only the parts that it
touches, as a new snapshot. Readers take the newest copy of each part.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtide.schema import KEY
from revtide.sources.tables import table_path

# Size of the Parquet files that one part of an updated table starts with.
PART_BYTES = 512 << 20


def _label(snapshot: str) -> str:
    """The step that wrote a snapshot folder."""
    return snapshot.rsplit("/", 1)[-1].split("-", 1)[-1]


class TableStore:
    """Tables read from ``base_folder`` and extended in ``write_folder``.

    ``base_folder`` holds ``<name>.parquet`` datasets and is never written.
    New segments and snapshots go below ``write_folder``.
    """

    def __init__(self, spark: SparkSession, base_folder: str | None, write_folder: str):
        self.spark = spark
        self.base = base_folder.rstrip("/") if base_folder else None
        self.out = write_folder.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._fs(path)
        return fs.exists(p)

    def _children(self, path: str) -> list[str]:
        p, fs = self._fs(path)
        if not fs.exists(p):
            return []
        names = []
        for st in fs.listStatus(p):
            n = st.getPath().getName()
            if st.isDirectory() and not n.startswith((".", "_")):
                names.append(f"{path}/{n}")
        return sorted(names)

    def segments(self, name: str) -> list[str]:
        return self._children(f"{self.out}/{name}/segments")

    def snapshots(self, name: str, exclude: tuple[str, ...] = ()) -> list[str]:
        """Complete snapshots of ``name`` in order, up to the first one written
        by a step named in ``exclude``: what that step saw when it ran."""
        found = []
        for p in self._children(f"{self.out}/{name}/snapshots"):
            if self.exists(f"{p}/_SUCCESS"):
                if _label(p) in exclude:
                    break
                found.append(p)
        return found

    def _new_snapshot(self, name: str, label: str) -> str:
        """Folder for the snapshot of step ``label``: its own one again when it
        is replayed, unless that was cut short and others have followed."""
        existing = self._children(f"{self.out}/{name}/snapshots")
        for p in existing:
            if _label(p) == label and (p == existing[-1] or self.exists(f"{p}/_SUCCESS")):
                return p
        return f"{self.out}/{name}/snapshots/{len(existing):06d}-{label}"

    def _parts(self, snapshots: list[str]) -> dict[int, str]:
        """Newest folder of each part; none when the last full snapshot has no parts."""
        newest: dict[int, str] = {}
        for s in snapshots:
            parts = {int(p.rsplit("=", 1)[-1]): p for p in self._children(s)}
            newest = newest | parts if parts else {}
        return newest

    def read(self, name: str, exclude: tuple[str, ...] = ()) -> DataFrame:
        """The current content of table ``name``: its latest snapshot (or
        the base data) plus every segment appended since.

        Segments and snapshots written by the steps named in ``exclude`` are
        left out, so that a step being replayed does not see its own earlier
        output."""
        parts = self._parts(self.snapshots(name, exclude))
        if parts:
            return self._read_parts(parts.values())
        paths = self._whole(name, exclude) + [
            s for s in self.segments(name)
            if s.rsplit("/", 1)[-1] not in exclude and self.exists(f"{s}/_SUCCESS")
        ]
        if not paths:
            raise FileNotFoundError(f"table {name} has no data")
        return self.spark.read.parquet(*paths)

    def _whole(self, name: str, exclude: tuple[str, ...]) -> list[str]:
        """Path of the latest snapshot of a table without parts, or of its base data."""
        base = [table_path(self.base, name)] if self.base else []
        return self.snapshots(name, exclude)[-1:] or [p for p in base if self.exists(p)]

    def read_base(self, name: str) -> DataFrame:
        """The table as it was before this store appended to it."""
        snaps = self.snapshots(name)
        if snaps:
            return self.spark.read.parquet(snaps[0])
        return self.spark.read.parquet(table_path(self.base, name))

    def read_segments(self, name: str, exclude: tuple[str, ...] = ()) -> DataFrame | None:
        """Only the rows appended by this store, or None before the first append."""
        paths = [
            s for s in self.segments(name)
            if s.rsplit("/", 1)[-1] not in exclude and self.exists(f"{s}/_SUCCESS")
        ]
        return self.spark.read.parquet(*paths) if paths else None

    def append(self, name: str, rows: DataFrame, segment: str) -> DataFrame:
        """Write ``rows`` as segment ``segment`` of ``name``; return them as read back."""
        path = f"{self.out}/{name}/segments/{segment}"
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def replace(self, name: str, rows: DataFrame, label: str = "snapshot") -> DataFrame:
        """Write ``rows`` as the new full content of ``name``.

        Each snapshot is a new folder numbered after the existing ones, so
        ``rows`` may be computed from the snapshot it replaces; readers move
        to it once it is complete. A step replayed with the same ``label``
        rewrites its own snapshot.
        """
        path = self._new_snapshot(name, label)
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def _read_parts(self, paths) -> DataFrame:
        return self.spark.read.parquet(*paths).where("_end_of_part is null").drop("_end_of_part")

    def update(
        self, name: str, keys: DataFrame, change: Callable[[DataFrame], DataFrame], label: str,
        start: DataFrame | None = None, part_bytes: int = PART_BYTES,
    ) -> None:
        """Replace rows of the documents in ``keys`` (with the columns of KEY).

        ``change`` gets the rows of all parts that hold such documents and
        returns their new rows; it may only add or alter rows of these
        documents. The first update lays the whole table out in parts of about
        ``part_bytes``; ``start`` is its content if it is not stored yet. Like
        ``replace``, a step replayed with the same ``label`` starts from what it
        saw the first time. Updated tables have no segments.
        """
        parts = self._parts(self.snapshots(name, (label,)))
        # Every part has a folder, so their number tells how rows are hashed.
        found = [self._fs(p) for p in self._whole(name, (label,))]
        n = len(parts) or 1 + sum(fs.getContentSummary(p).getLength() for p, fs in found) // part_bytes
        part = F.pmod(F.xxhash64(*KEY), F.lit(n)).cast("int")
        if parts:
            touched = [r.part for r in keys.select(part.alias("part")).distinct().collect()]
            if not touched:
                return
            rows = self._read_parts(parts[p] for p in touched)
        else:
            touched = list(range(n))
            rows = self.read(name, (label,)) if start is None else start
        # A row that marks its end keeps the folder of a part without documents.
        ends = self.spark.createDataFrame([(p, True) for p in touched], "part int, _end_of_part boolean")
        new = change(rows).withColumn("part", part).unionByName(ends, allowMissingColumns=True)
        path = self._new_snapshot(name, label)
        # A part is written by several tasks, so that none has to sort it whole.
        new.hint("rebalance", F.col("part")).write.partitionBy("part").mode("overwrite").parquet(path)

    def write(self, name: str, rows: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write a derived table (quarantine, report) and read it back."""
        path = f"{self.out}/{name}"
        rows.write.partitionBy(*partition_by).mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)
