"""Committed state folders on any Hadoop file system.

A run writes its tables into a fresh folder and then a ``_COMMITTED`` marker;
readers only use folders that carry the marker, so a run that dies half way
leaves the previous state readable.  Small progress records (one JSON file per
completed step) let a job resume after a stop.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root

MARKER = "_COMMITTED"


class StateStore:
    """Folders and small records under ``root`` (a local, HDFS or object-store URI)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(self._conf)

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def new_folder(self, area: str, name: str) -> str:
        """A folder for this attempt alone, so that a rerun never writes over what is in use."""
        return self.path(area, f"{name}-{uuid.uuid4().hex[:12]}")

    def qualified(self, path: str) -> str:
        """The full URI of ``path`` (scheme included)."""
        return str(self._fs.makeQualified(self._Path(path)).toUri().toString())

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def write_text(self, path: str, text: str) -> None:
        out = self._fs.create(self._Path(path), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._Path(path))
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def list_names(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return sorted(str(s.getPath().getName()) for s in self._fs.listStatus(self._Path(path)))

    def is_committed(self, folder: str) -> bool:
        return self.exists(f"{folder}/{MARKER}")

    def commit(self, folder: str, info: dict | None = None) -> None:
        self.write_text(f"{folder}/{MARKER}", json.dumps(info or {}, sort_keys=True, default=str))

    def write_tables(self, folder: str, tables: dict[str, DataFrame]) -> dict[str, int]:
        """Write every table under ``folder`` and commit it only after all succeeded.

        Returns the rows written per table, counted during the write.  A
        committed folder is never written again, since others may read it.
        """
        if self.is_committed(folder):
            raise FileExistsError(f"{folder} already holds committed tables")
        counts = {}
        for name, df in tables.items():
            obs = Observation(f"rows_{name}")
            df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(f"{folder}/{name}")
            counts[name] = int(obs.get["rows"])
        self.commit(folder, counts)
        return counts

    def read_tables(self, folder: str, names) -> dict[str, DataFrame]:
        if not self.is_committed(folder):
            raise FileNotFoundError(f"no committed state in {folder}")
        return {n: self.spark.read.parquet(f"{folder}/{n}") for n in names}

    def record(self, name: str, info: dict) -> None:
        self.write_text(self.path("progress", name + ".json"), json.dumps(info, sort_keys=True, default=str))

    def records(self) -> dict[str, dict]:
        out = {}
        for n in self.list_names(self.path("progress")):
            if n.endswith(".json"):
                out[n[:-5]] = json.loads(self.read_text(self.path("progress", n)))
        return out


def _fingerprint(spark: SparkSession, inputs: Sequence[str]) -> str:
    """A digest of the names, sizes and times of all files below ``inputs``; Spark lists them, none is read."""
    if not inputs:
        return ""
    store = StateStore(spark, inputs[0])
    found = [i for i in inputs if store.exists(i)]
    if not found:
        return "none"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(found)
    mark = F.xxhash64("path", "length", F.col("modificationTime").cast("long"))
    return "-".join(map(str, files.agg(F.count("*"), F.bit_xor(mark), F.sum(F.shiftright(mark, 24))).first()))


def work_root(spark: SparkSession, job: str, *inputs: str) -> str:
    """A folder for ``job`` under the session's checkpoint folder, keyed by its inputs.

    Whenever a file of an input is added, removed or changed, the folder is a
    new one, so that no job goes on from results of older data. The checkpoint
    folder is the shared location the cluster names in
    ``spark.checkpoint.dir``; a job never falls back to a machine-local folder.
    """
    base = checkpoint_root(spark)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; stateful jobs need a shared folder")
    digest = hashlib.sha1("|".join([*inputs, _fingerprint(spark, inputs)]).encode()).hexdigest()[:16]
    return f"{base}/tillroll/{job}-{digest}"
