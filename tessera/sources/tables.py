"""Reading the input tables of a folder, and a folder of versioned output tables.

Input tables are Parquet files ``{folder}/{name}.parquet``. Each known table is read with an
explicit schema, so a job never infers types and column pruning reaches the scan.

Outputs go to a :class:`Warehouse`: every write adds a new committed version folder and
readers take the newest one, so replacing a table never deletes or rewrites files that
another reader may be scanning, and a write that dies half way is simply never committed.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

# The setting for how many files a task of a partitioned write keeps open.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"

LOG_COLUMNS = ("ts", "vin", "speed", "fuel_level", "location", "engine_temp")

SCHEMAS = {
    "vehicle_logs": "ts timestamp_ntz, vin string, speed int, fuel_level int, location string, "
    "engine_temp int, received_at timestamp_ntz",
    "upload_lines": "line_id bigint, upload_id bigint, line_no int, received_at timestamp_ntz, line string",
    "fragment_ranges": "fragment string, vin_from string, vin_to string",
    "column_groups": "group_name string, column_name string, position int",
    "operational_store": "fragment string, ts timestamp_ntz, vin string, speed int, fuel_level int, "
    "location string",
    "diagnostic_store": "fragment string, ts timestamp_ntz, vin string, engine_temp int",
    "purge_requests": "request_id bigint, vin string, ts timestamp_ntz, requested_at timestamp_ntz",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``folder``; known tables get their declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Warehouse:
    """A folder of named tables, each a sequence of committed version folders.

    ``replace`` starts a new full version; ``append`` adds a delta on top of the current full
    version. A read unions the newest full version with the deltas after it. A version counts
    only once Spark's commit has written its ``_SUCCESS`` marker. One writer per table at a time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    # ----- versions -------------------------------------------------------------------------
    # A version is a folder ``v=<sequence>-<kind>-<tag>-<stamp>`` under the table folder, so a
    # read of several versions is one scan with the version as a partition column.
    def _versions(self, name: str) -> list[tuple[int, str, str, str]]:
        """Committed versions as ``(sequence, kind, tag, path)``, oldest first; one glob finds
        every commit marker."""
        out = []
        for status in self._fs.globStatus(self._Path(f"{self.root}/{name}/v=*/_SUCCESS")) or []:
            folder = status.getPath().getParent().getName()
            parts = folder[2:].split("-", 3)
            if len(parts) == 4 and parts[0].isdigit():
                out.append((int(parts[0]), parts[1], parts[2], f"{self.root}/{name}/{folder}"))
        return sorted(out)

    def _next_folder(self, name: str, kind: str, tag: str) -> str:
        seq = 0
        for status in self._fs.globStatus(self._Path(f"{self.root}/{name}/v=*")) or []:
            head = status.getPath().getName()[2:].split("-", 1)[0]
            if head.isdigit():
                seq = max(seq, int(head))
        stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
        return f"{self.root}/{name}/v={seq + 1:010d}-{kind}-{tag}-{stamp}{uuid.uuid4().hex[:8]}"

    def _write(self, name: str, df: DataFrame, kind: str, tag: str, partition_by: Sequence[str], open_files: int = 0) -> str:
        path = self._next_folder(name, kind, tag)
        self._write_schema(path, df.schema)
        # The folder is new and holds only the schema file, so appending writes a fresh version.
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if not open_files:
            writer.parquet(path)
            return path
        before = self.spark.conf.get(OPEN_FILES)
        self.spark.conf.set(OPEN_FILES, str(open_files))
        try:
            writer.parquet(path)
        finally:
            self.spark.conf.set(OPEN_FILES, before)
        return path

    def _write_schema(self, path: str, schema: StructType) -> None:
        # Saved beside the data: a partitioned write of no rows leaves no file to read it from.
        self._write_text(f"{path}/_schema.json", schema.json())

    def _read_schema(self, path: str) -> StructType | None:
        target = f"{path}/_schema.json"
        if not self._fs.exists(self._Path(target)):
            return None
        return StructType.fromJson(json.loads(self._read_text(target)))

    # ----- public API -----------------------------------------------------------------------
    def exists(self, name: str) -> bool:
        return bool(self._versions(name))

    def has_tag(self, name: str, tag: str) -> bool:
        """True when any committed version of ``name`` carries ``tag``; writers use it to apply
        a retried step (such as a stream's micro-batch) only once."""
        clean = _clean(tag)
        return any(v[2] == clean for v in self._versions(name))

    def last_tag(self, name: str) -> str | None:
        """The tag of the newest write of ``name``, compactions aside."""
        return next((v[2] for v in reversed(self._versions(name)) if v[2] != "compacted"), None)

    def replace(self, name: str, df: DataFrame, partition_by: Sequence[str] = (), tag: str = "x") -> DataFrame:
        """Make ``df`` the new content of ``name``; earlier versions are left in place, unread."""
        self._write(name, df, "full", _clean(tag), partition_by)
        return self.read(name)

    def compact(self, name: str, min_deltas: int = 32, partition_by: Sequence[str] = ()) -> bool:
        """Fold the deltas of ``name`` into one new full version once there are at least
        ``min_deltas`` of them, so tables that grow by many small appends (one per stream
        micro-batch) keep few files and a short version list. Tags of the folded deltas stay
        visible, since earlier versions are kept. Returns whether it compacted."""
        current = self._current(name)
        if len(current) - 1 < min_deltas:
            return False
        self._write(name, self.read(name), "full", "compacted", partition_by)
        return True

    def read_or_empty(self, name: str, schema: str | StructType) -> DataFrame:
        """The table, or an empty frame of ``schema`` when nothing was committed yet."""
        if self.exists(name):
            return self.read(name)
        return self.spark.createDataFrame([], schema)

    def append(self, name: str, df: DataFrame, partition_by: Sequence[str] = (), tag: str | None = None, open_files: int = 0) -> bool:
        """Add ``df``'s rows to ``name``. With a ``tag``, a second append under the same tag does
        nothing and returns False, so a retried batch is not applied twice. With ``open_files``, a task
        writes to as many partitions at the same time instead of sorting its rows by partition first."""
        if tag is not None and self.has_tag(name, _clean(tag)):
            return False
        current = self._current(name)
        kind = "delta" if current else "full"
        base = self._read_schema(current[0][3]) if current else None
        if base is not None and set(base.fieldNames()) == set(df.columns):
            df = df.select(*base.fieldNames())
        self._write(name, df, kind, _clean(tag or "x"), partition_by, open_files)
        return True

    def adopt(self, name: str, path: str, schema: str | StructType | None = None) -> DataFrame:
        """Make an existing Parquet table at ``path`` the new full version of ``name``, without
        copying it: the version folder only records where the rows are. Later appends and
        replacements never touch ``path``."""
        folder = self._next_folder(name, "full", "adopted")
        self._fs.mkdirs(self._Path(folder))
        if schema is not None:
            struct = schema if isinstance(schema, StructType) else self.spark.read.schema(schema).parquet(path).schema
            self._write_schema(folder, struct)
        self._write_text(f"{folder}/_LINK", path)
        self._write_text(f"{folder}/_SUCCESS", "")
        return self.read(name)

    def adopt_if_missing(self, name: str, path: str, schema: str | StructType | None = None) -> DataFrame:
        """:meth:`adopt` the input only when the table has no committed version yet, so a rerun
        continues from the table's current state."""
        return self.read(name) if self.exists(name) else self.adopt(name, path, schema)

    def _write_text(self, path: str, text: str) -> None:
        stream = self._fs.create(self._Path(path), False)
        stream.write(bytearray(text.encode("utf-8")))
        stream.close()

    def _read_text(self, path: str) -> str:
        stream = self._fs.open(self._Path(path))
        reader = self.spark._jvm.java.io.BufferedReader(self.spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        text = reader.readLine()
        reader.close()
        return text or ""

    def _data_path(self, folder: str) -> str:
        link = f"{folder}/_LINK"
        return self._read_text(link) if self._fs.exists(self._Path(link)) else folder

    def _current(self, name: str) -> list[tuple[int, str, str, str]]:
        versions = self._versions(name)
        start = max((i for i, v in enumerate(versions) if v[1] == "full"), default=None)
        return [] if start is None else versions[start:]

    def read(self, name: str) -> DataFrame:
        """The newest full version and the deltas after it, as one scan (plus one per adopted
        input)."""
        current = self._current(name)
        if not current:
            raise FileNotFoundError(f"no committed version of table {name} under {self.root}")
        schema = self._read_schema(current[0][3])
        links = [v for v in current if self._fs.exists(self._Path(f"{v[3]}/_LINK"))]
        written = [v[3] for v in current if v not in links]
        frames = []
        for v in links:
            reader = self.spark.read.schema(schema) if schema else self.spark.read
            frames.append(reader.parquet(self._data_path(v[3])))
        if written:
            with_version = StructType(list(schema.fields) + [StructField("v", StringType())]) if schema else None
            reader = self.spark.read.option("basePath", f"{self.root}/{name}")
            reader = reader.schema(with_version) if with_version else reader
            frames.append(reader.parquet(*written))
        cols = schema.fieldNames() if schema else [c for c in frames[-1].columns if c != "v"]
        return reduce(DataFrame.unionByName, [f.select(*cols) for f in frames])


def _clean(tag: str) -> str:
    return "".join(ch if ch.isalnum() else "_" for ch in str(tag))
