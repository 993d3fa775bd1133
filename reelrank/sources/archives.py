"""Uploaded zip archives holding a movies and a ratings CSV file.

Spark has no zip reader, so archives are opened with ``zipfile`` inside
``mapInArrow`` tasks.  A task opens each archive of its partition once: it checks
that all members are whole, then streams the lines of the two CSV files piece by
piece, and ends with one row that tells the archive's status.  Beside the archive
itself it holds one piece of a member at a time, however large that is.
"""

from __future__ import annotations

import io
import sys
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship this module's task functions by value, so Python workers need not
# import the package themselves.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows with a member are its lines; the one without tells the archive's status.
ENTRY_SCHEMA = ("archive_id long, file_name string, member string, kind string, line_no long, line string, is_utf8 boolean, "
                "readable boolean, has_movies boolean, has_ratings boolean, members int")
PIECE_BYTES = 4 << 20
# Member names that carry each kind of file, alone or at the end of a folder path.
MEMBER_KINDS = {"movies.csv": "movies", "ratings.csv": "ratings"}


def member_kind(name: str) -> str | None:
    """'movies' or 'ratings' for a member named like the two CSV files, else None."""
    for base, kind in MEMBER_KINDS.items():
        if name == base or name.endswith("/" + base):
            return kind
    return None


def _open(content: bytes) -> zipfile.ZipFile | None:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        if archive.testzip() is not None:
            return None
        return archive
    except (zipfile.BadZipFile, zipfile.LargeZipFile, OSError, EOFError, ValueError,
            NotImplementedError, RuntimeError):
        return None


def _pieces(archive: zipfile.ZipFile, name: str) -> Iterator[list[bytes]]:
    """Lines of a member, a few megabytes at a time; the empty piece after a final line feed is no line."""
    rest: list[bytes] = []
    with archive.open(name) as member:
        while data := member.read(PIECE_BYTES):
            first, *lines = data.split(b"\n")
            rest.append(first)
            if lines:
                yield [b"".join(rest), *lines[:-1]]
                rest = [lines[-1]]
    if last := b"".join(rest):
        yield [last]


def _is_utf8(line: bytes) -> bool:
    try:
        line.decode()
    except UnicodeDecodeError:
        return False
    return True


def _entries(with_lines: bool):
    """Task function that reads every archive once; without lines it emits the status rows alone."""
    def batch(archive_id: int, file_name: str, n: int, values: dict) -> pa.RecordBatch:
        fields = [pa.field("archive_id", pa.int64()), pa.field("file_name", pa.string()), pa.field("member", pa.string()), pa.field("kind", pa.string()),
                  pa.field("line_no", pa.int64()), pa.field("line", pa.string()), pa.field("is_utf8", pa.bool_()), pa.field("readable", pa.bool_()),
                  pa.field("has_movies", pa.bool_()), pa.field("has_ratings", pa.bool_()), pa.field("members", pa.int32())]
        told = {"archive_id": [archive_id] * n, "file_name": [file_name] * n} | values
        return pa.RecordBatch.from_arrays([pa.array(told.get(f.name, [None] * n), f.type) for f in fields], schema=pa.schema(fields))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for archive_id, file_name, content in zip(*rows.columns):
                archive_id, file_name = archive_id.as_py(), file_name.as_py()
                archive = _open(content.as_py() or b"")
                names = archive.namelist() if archive else []
                for name in names if with_lines else []:
                    if (kind := member_kind(name)) is None:
                        continue
                    before = 0
                    for lines in _pieces(archive, name):
                        n = len(lines)
                        yield batch(archive_id, file_name, n, {
                            "member": [name] * n, "kind": [kind] * n, "line_no": range(before + 1, before + n + 1),
                            "line": [x.decode(errors="replace") for x in lines], "is_utf8": [_is_utf8(x) for x in lines]})
                        before += n
                kinds = {member_kind(n) for n in names}
                yield batch(archive_id, file_name, 1, {"readable": [archive is not None], "has_movies": ["movies" in kinds],
                                                       "has_ratings": ["ratings" in kinds], "members": [len(names) if archive else None]})

    return read


def read_entries(archives: DataFrame, with_lines: bool = True) -> DataFrame:
    """All lines and the status of every archive (``ENTRY_SCHEMA``) in one pass; write it before reading it twice.

    Archives that don't open as a complete zip file give a status only.  In a line that
    isn't UTF-8 the bytes in question are replaced, and ``is_utf8`` is false.
    """
    return archives.select("archive_id", "file_name", "content").mapInArrow(_entries(with_lines), ENTRY_SCHEMA)


def status_of(entries: DataFrame) -> DataFrame:
    """Whether each archive opens, holds a movies and a ratings file, and its entry count."""
    return entries.where(F.col("member").isNull()).select("archive_id", "file_name", "readable", "has_movies", "has_ratings", "members")


def archive_status(archives: DataFrame) -> DataFrame:
    """:func:`status_of` archives whose lines aren't needed."""
    return status_of(read_entries(archives, with_lines=False))


def lines_of(entries: DataFrame) -> DataFrame:
    """``archive_id, member, kind, line_no, line`` of every line; a carriage return at a line end stays in the line."""
    return entries.where(F.col("member").isNotNull()).select("archive_id", "member", "kind", "line_no", "line")


def unpack_archives(archives: DataFrame) -> DataFrame:
    """:func:`lines_of` the movies and ratings members of archives that open."""
    return lines_of(read_entries(archives))


def unusable(status: DataFrame) -> DataFrame:
    """Archives that contribute nothing to a refresh, with the first reason that applies."""
    reason = (F.when(~F.col("readable"), F.lit("unreadable"))
              .when(~F.col("has_movies"), F.lit("no_movies"))
              .when(~F.col("has_ratings"), F.lit("no_ratings")))
    return status.select("archive_id", "file_name", reason.alias("reason")).where(
        F.col("reason").isNotNull())
