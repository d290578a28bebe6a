"""A keyed Parquet table that is replaced by whole versions.

Parquet files cannot be updated in place, and a job must never overwrite the
folder it is reading. A keyed table therefore lives in a folder of versions:

    <root>/_table.json                 schema and primary key, written on create
    <root>/v=<n>-<attempt>/            the complete table as of version n
    <root>/_commits/<n>.json           commit record of version n

A commit first writes a new folder for version n from a DataFrame (which may
read version n-1),
then publishes ``_commits/<n>.json`` by an atomic rename. Readers take the
newest commit, so a failed writer leaves the table as it was. The commit record
also carries the ledger of applied batch ids per writer and a small state map,
so that "merge this batch" and "remember that it was merged" happen in one
commit, and a replayed batch can be recognised and skipped.

All file operations go through the Hadoop FileSystem API, so the root may be on
any file system the cluster can reach.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_VERSION_DIGITS = 20


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to ``path`` atomically: a temporary file, then a rename."""
    fs, target = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(target.getParent(), "." + target.getName() + ".tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, target):
        fs.delete(tmp, False)
        raise RuntimeError(f"could not publish {path}; another writer committed it first")


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def _ledger_has(entry: dict, batch_id) -> bool:
    if isinstance(batch_id, int) or str(batch_id).lstrip("-").isdigit():
        b = int(batch_id)
        return any(lo <= b <= hi for lo, hi in entry.get("ranges", []))
    return str(batch_id) in entry.get("names", [])


def _ledger_add(entry: dict, batch_id) -> dict:
    """Record ``batch_id``; integer ids are kept as merged ranges, so a stream's
    contiguous batch ids take constant space."""
    entry = {"ranges": [list(r) for r in entry.get("ranges", [])], "names": list(entry.get("names", []))}
    if isinstance(batch_id, int) or str(batch_id).lstrip("-").isdigit():
        b = int(batch_id)
        ranges = sorted(entry["ranges"] + [[b, b]])
        merged = [ranges[0]]
        for lo, hi in ranges[1:]:
            if lo <= merged[-1][1] + 1:
                merged[-1][1] = max(merged[-1][1], hi)
            else:
                merged.append([lo, hi])
        entry["ranges"] = merged
    else:
        entry["names"].append(str(batch_id))
    return entry


@dataclass
class Commit:
    version: int
    ledger: dict[str, dict]
    state: dict
    path: str | None = None


class KeyedTable:
    """A table with a primary key, versioned under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._known_version: int | None = None

    # -- definition ---------------------------------------------------------
    def create_if_absent(self, schema: StructType, key: list[str]) -> "KeyedTable":
        """Record the schema and primary key once, and start with an empty version."""
        if _read_text(self.spark, f"{self.root}/_table.json") is None:
            definition = {"schema": json.loads(schema.json()), "key": list(key)}
            _write_text(self.spark, f"{self.root}/_table.json", json.dumps(definition))
        if self.latest_commit() is None:
            empty = self.spark.createDataFrame([], schema)
            self._commit(empty, Commit(0, {}, {}))
        return self

    @property
    def key(self) -> list[str]:
        return self._definition()["key"]

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self._definition()["schema"])

    def _definition(self) -> dict:
        text = _read_text(self.spark, f"{self.root}/_table.json")
        if text is None:
            raise FileNotFoundError(f"no keyed table at {self.root}")
        return json.loads(text)

    # -- reading --------------------------------------------------------------
    def latest_commit(self) -> Commit | None:
        version = self._latest_version()
        if version is None:
            return None
        record = json.loads(_read_text(self.spark, self._commit_path(version)))
        return Commit(record["version"], record.get("ledger", {}), record.get("state", {}), record.get("path"))

    def _exists(self, version: int) -> bool:
        fs, p = _fs(self.spark, self._commit_path(version))
        return fs.exists(p)

    def _latest_version(self) -> int | None:
        """The newest committed version.

        Versions are committed one after another, so once a version is known
        the newest is found by probing forward from it; all commit records are
        listed only the first time.
        """
        version = self._known_version
        if version is None or not self._exists(version):
            fs, p = _fs(self.spark, f"{self.root}/_commits")
            if not fs.exists(p):
                return None
            names = [s.getPath().getName() for s in fs.listStatus(p)]
            versions = sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())
            if not versions:
                return None
            version = versions[-1]
        while self._exists(version + 1):
            version += 1
        self._known_version = version
        return version

    def read(self) -> DataFrame:
        commit = self.latest_commit()
        if commit is None:
            raise FileNotFoundError(f"no committed version at {self.root}")
        return self.spark.read.schema(self.schema).parquet(commit.path or self._data_path(commit.version))

    def applied(self, writer: str, batch_id) -> bool:
        """Whether ``writer`` has already committed batch ``batch_id``."""
        commit = self.latest_commit()
        return commit is not None and _ledger_has(commit.ledger.get(writer, {}), batch_id)

    def state(self) -> dict:
        commit = self.latest_commit()
        return {} if commit is None else dict(commit.state)

    # -- writing --------------------------------------------------------------
    def commit(self, df: DataFrame, writer: str | None = None, batch_id=None, state: dict | None = None) -> bool:
        """Publish ``df`` as the next version; with a batch id, at most once per writer.

        Returns False, and changes nothing, when ``writer`` already committed
        ``batch_id``.
        """
        current = self.latest_commit()
        if current is None:
            raise FileNotFoundError(f"create the table at {self.root} first")
        ledger = dict(current.ledger)
        if writer is not None and batch_id is not None:
            if _ledger_has(ledger.get(writer, {}), batch_id):
                return False
            ledger[writer] = _ledger_add(ledger.get(writer, {}), batch_id)
        merged_state = dict(current.state)
        if state:
            merged_state.update(state)
        self._commit(df, Commit(current.version + 1, ledger, merged_state))
        return True

    def _commit(self, df: DataFrame, commit: Commit) -> None:
        ordered = df.select(*[f.name for f in self.schema.fields]) if self._has_definition() else df
        # Each attempt writes a folder of its own: a failed attempt leaves an
        # unreferenced folder behind and nothing is ever overwritten.
        path = f"{self._data_path(commit.version)}-{uuid.uuid4().hex[:12]}"
        ordered.write.mode("errorifexists").parquet(path)
        record = {"version": commit.version, "ledger": commit.ledger, "state": commit.state, "path": path}
        _write_text(self.spark, self._commit_path(commit.version), json.dumps(record))

    def _has_definition(self) -> bool:
        return _read_text(self.spark, f"{self.root}/_table.json") is not None

    def _data_path(self, version: int) -> str:
        return f"{self.root}/v={version:0{_VERSION_DIGITS}d}"

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:0{_VERSION_DIGITS}d}.json"
