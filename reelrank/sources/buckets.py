"""Tables by film, stored in buckets that are replaced one at a time.

A film's rows lie in the bucket that a hash of its id names.  Every commit writes
new folders for the buckets it touches and then a manifest: one small file that
names the current folder of each bucket of each table.  A batch that touches one
film so rewrites one bucket, readers open as many folders after a thousand batches
as after the first, and tables committed together change together.

A manifest becomes visible by a rename.  If two writers start from the same
version, the second one fails and leaves the stored tables as they were.

Layout: ``manifests/<version>.json`` and ``data/<commit>/<table>/bucket=<n>/``.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 64


class FilmBuckets:
    """Tables with a ``movie_id`` column under ``root``, committed together.

    ``schemas`` names the tables.  ``buckets`` counts when the first version is
    written and stays from then on; choose it so that a bucket fits well into one
    task.  ``keep`` versions stay readable.  Folders that only older ones used are
    removed, if this object wrote them; :meth:`unused` lists those of earlier runs.
    """

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType], buckets: int = BUCKETS, keep: int = 2):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = schemas
        self.buckets = buckets
        self.keep = keep
        self._made: set[str] = set()

    def _at(self, path: str):
        """Path under the root and the file system that holds it."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{path}")
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _names(self, path: str) -> list[str]:
        place, files = self._at(path)
        return sorted(s.getPath().getName() for s in files.listStatus(place)) if files.exists(place) else []

    def versions(self) -> list[int]:
        """Committed versions that are still there, oldest first."""
        return [int(n[:-5]) for n in self._names("manifests") if n.endswith(".json") and n[:-5].isdigit()]

    def _manifest(self, version: int) -> dict:
        text = self.spark.read.text(f"{self.root}/manifests/{version:012d}.json", wholetext=True).first()[0]
        return json.loads(text)

    def _newest(self) -> dict:
        versions = self.versions()
        return self._manifest(versions[-1]) if versions else {"version": 0, "buckets": self.buckets, "tables": {name: {} for name in self.schemas}}

    def read(self, table: str) -> DataFrame:
        """The newest version of a table; no rows before the first commit."""
        return self._rows(self._newest(), table)

    def _rows(self, manifest: dict, table: str, buckets: Iterable[int] | None = None) -> DataFrame:
        folders = manifest["tables"][table]
        wanted = folders.values() if buckets is None else [folders[str(b)] for b in buckets if str(b) in folders]
        paths = [f"{self.root}/{folder}" for folder in sorted(wanted)]
        if not paths:
            return self.spark.createDataFrame([], self.schemas[table])
        return self.spark.read.schema(self.schemas[table]).parquet(*paths)

    def replace(self, tables: dict[str, DataFrame]) -> int:
        """Replace whole tables; returns the new version."""
        old = self._newest()
        return self._commit(old, {name: self._write(old, name, rows) for name, rows in tables.items()})

    def rewrite(self, films: DataFrame, change: Callable[..., dict[str, DataFrame]]) -> int:
        """Replace the buckets that hold any ``movie_id`` of ``films``; returns the version that holds the change.

        ``change`` gets all rows of these buckets, each table by its name, and returns
        the tables that change, with all rows that these buckets shall hold.  Without any
        film nothing is written.
        """
        old = self._newest()
        touched = sorted(r[0] for r in films.select(_bucket(old).alias("bucket")).distinct().collect())
        if not touched:
            return old["version"]
        changed = change(**{name: self._rows(old, name, touched) for name in self.schemas})
        new = {}
        for name, rows in changed.items():
            written = self._write(old, name, rows)
            if outside := written.keys() - {str(b) for b in touched}:
                raise ValueError(f"rows of {name} fall into buckets that the given films don't touch: {sorted(outside)}")
            new[name] = {b: f for b, f in old["tables"][name].items() if int(b) not in touched} | written
        return self._commit(old, new)

    def _write(self, manifest: dict, table: str, rows: DataFrame) -> dict[str, str]:
        """Write rows into new bucket folders; returns the folder of each bucket that has rows."""
        folder = f"data/{uuid.uuid4().hex}/{table}"
        names = [f.name for f in self.schemas[table].fields]
        # A bucket is one file, sorted by film so that a reader of few films skips most of it.
        placed = rows.select(*names, _bucket(manifest).alias("bucket")).repartition("bucket").sortWithinPartitions("bucket", "movie_id")
        placed.write.partitionBy("bucket").parquet(f"{self.root}/{folder}")
        written = {n.split("=")[1]: f"{folder}/{n}" for n in self._names(folder) if n.startswith("bucket=")}
        self._made |= set(written.values())
        return written

    def _commit(self, old: dict, tables: dict[str, dict[str, str]]) -> int:
        manifest = {"version": old["version"] + 1, "buckets": old["buckets"], "tables": old["tables"] | tables}
        name = f"manifests/{manifest['version']:012d}.json"
        draft, files = self._at(f"manifests/_{uuid.uuid4().hex}")
        final, _ = self._at(name)
        out = files.create(draft, False)
        out.write(bytearray(json.dumps(manifest), "utf-8"))
        out.close()
        if files.exists(final) or not files.rename(draft, final):
            files.delete(draft, False)
            raise RuntimeError(f"another writer has committed version {manifest['version']} of {self.root}")
        self._made.add(name)
        self._remove_old()
        return manifest["version"]

    def unused(self) -> list[str]:
        """Manifests and bucket folders under the root that none of the ``keep`` newest versions uses."""
        versions = self.versions()
        used = self._used(versions[-self.keep:])
        folders = [f"data/{c}/{t}/{b}" for c in self._names("data") for t in self._names(f"data/{c}")
                   for b in self._names(f"data/{c}/{t}") if b.startswith("bucket=")]
        return [p for p in [*(f"manifests/{v:012d}.json" for v in versions), *folders] if p not in used]

    def _used(self, versions: list[int]) -> set[str]:
        held = {f for v in versions for folders in self._manifest(v)["tables"].values() for f in folders.values()}
        return held | {f"manifests/{v:012d}.json" for v in versions}

    def _remove_old(self) -> None:
        versions = self.versions()
        if len(versions) <= self.keep:
            return
        for path in self._made - self._used(versions[-self.keep:]):
            place, files = self._at(path)
            files.delete(place, True)
            self._made.discard(path)


def _bucket(manifest: dict) -> Column:
    return F.pmod(F.xxhash64("movie_id"), F.lit(manifest["buckets"])).cast("int")
