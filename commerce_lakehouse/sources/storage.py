"""Path-based table storage for the bronze, silver and gold layers.

Every table lives in ``{root}/{layer}/{name}/`` as numbered version folders
(``v000001``, ``v000002`` ...). A version is visible once Spark's job commit has
written its ``_SUCCESS`` marker, so a job that dies half way leaves nothing a
reader can see. Replacing a table writes the next version and never touches
the folder being read; appending adds files to the current version; truncating
opens a new, empty version. A delivery has a folder of its own within the version,
so landing it again adds nothing. Nothing is ever deleted.

Partitioned tables are kept by :class:`PartedTable` instead, so that one part can be
replaced without the others.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_lakehouse.schemas import conform_to, ddl
from commerce_lakehouse.sources.parts import PartedTable

_VERSION = re.compile(r"^v(\d{6,})$")


class FileSystem:
    """Thin access to the Hadoop file system behind a path (local, HDFS or object store)."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._fs(path)
        return bool(fs.exists(p))

    def list_dirs(self, path: str) -> list[str]:
        p, fs = self._fs(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]

    def list_files(self, path: str) -> list[str]:
        """Names of the files right in a folder; none if it is missing."""
        p, fs = self._fs(path)
        return [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()] if fs.exists(p) else []

    def delivered(self, path: str) -> list[dict]:
        """Path, name below ``path``, length and time of every data file at or under it."""
        p, fs = self._fs(path)
        if not fs.exists(p):
            return []
        files, found = fs.listFiles(p, True), []
        root = fs.getFileStatus(p).getPath().toString()
        while files.hasNext():
            f = files.next()
            full = f.getPath().toString()
            name = full.removeprefix(root).lstrip("/") or f.getPath().getName()
            if not any(step.startswith(("_", ".")) for step in name.split("/")):
                found.append({"path": full, "name": name, "length": f.getLen(), "time": f.getModificationTime()})
        return sorted(found, key=lambda f: f["name"])

    def checksum(self, path: str) -> str | None:
        """The checksum that the store itself keeps of a file's content, if it keeps one."""
        p, fs = self._fs(path)
        known = fs.getFileChecksum(p)
        return known and known.toString()

    def read_text(self, path: str) -> str:
        p, fs = self._fs(path)
        stream = fs.open(p)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def publish(self, path: str, text: str) -> None:
        """Write a new file that readers see complete or not at all."""
        if self.exists(path):
            raise FileExistsError(path)
        folder, _, name = path.rpartition("/")
        draft = f"{folder}/_{name}-{uuid.uuid4().hex[:8]}"
        self.touch(draft, text)
        p, fs = self._fs(draft)
        if not fs.rename(p, self._fs(path)[0]):
            raise FileExistsError(path)

    def touch(self, path: str, text: str = "") -> None:
        p, fs = self._fs(path)
        out = fs.create(p, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def mkdirs(self, path: str) -> None:
        p, fs = self._fs(path)
        fs.mkdirs(p)


class Warehouse:
    """Bronze, silver and gold tables under one root folder.

    ``layout`` arguments are the declared column lists from
    :mod:`commerce_lakehouse.schemas`; reads always return the declared columns.
    """

    LAYERS = ("bronze", "silver", "gold", "rejects", "ops")

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark)

    @classmethod
    def for_inputs(cls, spark: SparkSession, input_dir: str) -> Warehouse:
        """A warehouse kept under the session's ``spark.sql.warehouse.dir``,
        one per input folder, so loads of different inputs never mix."""
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        tag = hashlib.sha1(input_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
        return cls(spark, f"{base}/commerce_lakehouse/{tag}")

    # ------------------------------------------------------------ versions
    def table_path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _versions(self, layer: str, name: str) -> list[int]:
        found = []
        for d in self.fs.list_dirs(self.table_path(layer, name)):
            m = _VERSION.match(d)
            if m:
                found.append(int(m.group(1)))
        return sorted(found)

    def current_path(self, layer: str, name: str) -> str | None:
        """Folder of the newest committed version, or None if the table is missing."""
        base = self.table_path(layer, name)
        for v in reversed(self._versions(layer, name)):
            path = f"{base}/v{v:06d}"
            if self.fs.exists(f"{path}/_SUCCESS"):
                return path
        return None

    def next_version_path(self, layer: str, name: str) -> str:
        versions = self._versions(layer, name)
        nxt = (versions[-1] + 1) if versions else 1
        return f"{self.table_path(layer, name)}/v{nxt:06d}"

    def parted(self, layer: str, name: str) -> PartedTable:
        """The same table as one in parts."""
        return PartedTable(self.spark, self.fs, self.table_path(layer, name))

    def exists(self, layer: str, name: str) -> bool:
        return self.parted(layer, name).exists() or self.current_path(layer, name) is not None

    # ------------------------------------------------------------ writes
    def replace(self, layer: str, name: str, df: DataFrame, layout=None,
                part: str | None = None) -> DataFrame:
        """Write ``df`` as the table's next version and return it read back; with ``part``, in parts by that column."""
        df = df if layout is None else conform_to(df, layout)
        if part:
            self.parted(layer, name).commit(df, part, replaced=None)
        else:
            self._write_new_version(layer, name, df.write.mode("errorifexists"))
        return self.read(layer, name, layout)

    def _write_new_version(self, layer: str, name: str, writer, attempts: int = 5) -> None:
        """Write into the next free version folder; if another writer took it first, use the one after."""
        for attempt in range(attempts):
            target = self.next_version_path(layer, name)
            try:
                writer.parquet(target)
                return
            except AnalysisException as err:
                if "PATH_ALREADY_EXISTS" not in str(err) or attempt == attempts - 1:
                    raise

    def append(self, layer: str, name: str, df: DataFrame, layout=None, part: str | None = None) -> None:
        """Add rows to the current version (created on first use)."""
        df = df if layout is None else conform_to(df, layout)
        path = self.current_path(layer, name)
        if part:
            self.parted(layer, name).commit(df, part)
        elif path is None:
            self.replace(layer, name, df)
        else:
            df.write.mode("append").parquet(path)

    def deliver(self, layer: str, name: str, delivery: str, df: DataFrame, layout) -> None:
        """Add a delivery's rows to the current version, once however often it is called.

        A stopped try leaves a folder without ``_SUCCESS``, which readers skip; the next one takes a new folder.
        """
        if self.current_path(layer, name) is None:
            self.truncate(layer, name, layout)
        folder = f"{self.current_path(layer, name)}/delivery={delivery}"
        while self.fs.exists(folder):
            if self.fs.exists(f"{folder}/_SUCCESS"):
                return
            folder += "-again"
        conform_to(df, layout).write.mode("errorifexists").parquet(folder)

    def truncate(self, layer: str, name: str, layout) -> None:
        """Open a new empty version, so earlier rows are no longer visible."""
        empty = self.spark.createDataFrame([], ddl(layout))
        self._write_new_version(layer, name, empty.write.mode("errorifexists"))

    # ------------------------------------------------------------ reads
    def deliveries(self, layer: str, name: str) -> list[str]:
        """The complete deliveries in the current version of a table."""
        path = self.current_path(layer, name)
        found = [d for d in self.fs.list_dirs(path) if d.startswith("delivery=")] if path else []
        return sorted(d.removeprefix("delivery=") for d in found if self.fs.exists(f"{path}/{d}/_SUCCESS"))

    def read(self, layer: str, name: str, layout=None, deliveries: list[str] | None = None) -> DataFrame:
        """The table's rows, or only those of some of its deliveries."""
        if self.parted(layer, name).exists():
            df = self.parted(layer, name).read()
            return df if layout is None else conform_to(df, layout)
        path = self.current_path(layer, name)
        if path is None and layout is None:
            raise FileNotFoundError(f"table {layer}.{name} has no committed version under {self.root}")
        if path is None or deliveries == []:
            return self.spark.createDataFrame([], ddl(layout))
        known = self.deliveries(layer, name) if deliveries is None else deliveries
        folders = [f"{path}/delivery={d}" for d in known]
        if deliveries is None:
            folders = [f"{path}/*.parquet", *folders] if folders else [path]
        df = self.spark.read.parquet(*folders)
        return df if layout is None else conform_to(df, layout)

    # ------------------------------------------------------------ step markers
    def step_done(self, run: str, step: str) -> bool:
        return self.fs.exists(f"{self.root}/_steps/{run}/{step}")

    def mark_step(self, run: str, step: str) -> None:
        self.fs.touch(f"{self.root}/_steps/{run}/{step}", "done")

    def scratch(self, purpose: str) -> str:
        """A folder for a job's own working files, next to the tables."""
        return f"{self.root}/_work/{purpose}"
