"""Listing a media folder and extracting metadata from its files, as Spark jobs.

Listing walks the tree one depth at a time: the folders of one level are a
DataFrame, an Arrow-batched ``mapInPandas`` lists them on the executors, and the
sub-folders found become the next level. Files and listing errors are collected as
rows; a level is checkpointed before the next starts. With symlinks followed, each
folder carries the (device, inode) of its ancestors, so a link back up the tree is an
error row instead of an endless walk.

Extraction runs a caller's extractor on each planned file inside ``mapInPandas``;
a failing file becomes a row with ``error`` set and never stops the job. The default
extractor reads WAV headers (duration) and RIFF INFO tags with the standard library.
"""

from __future__ import annotations

import errno as errno_codes
import multiprocessing
import os
import pickle
import stat
import struct
import sys
import time
import wave
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunevault import schemas
from tunevault.session import shared_dir

# Executors get this module with the functions that use it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LEVEL = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("ancestors", T.ArrayType(T.StringType())),
    ]
)
_ENTRY = T.StructType(
    [
        T.StructField("kind", T.StringType()),  # file, dir or error
        T.StructField("path", T.StringType()),
        T.StructField("mtime_ms", T.LongType()),
        T.StructField("error", T.StringType()),
        T.StructField("errno", T.IntegerType()),
        T.StructField("ancestors", T.ArrayType(T.StringType())),
    ]
)


def _join(rel: str, name: str) -> str:
    return name if not rel else f"{rel}/{name}"


def _list_one(root: str, rel: str, ancestors: list[str], follow: bool) -> list[tuple]:
    """Entries directly inside one folder (relative path ``rel``)."""
    out: list[tuple] = []
    full = os.path.join(root, rel) if rel else root
    try:
        with os.scandir(full) as it:
            entries = list(it)
    except OSError as err:
        return [("error", rel, None, err.strerror or str(err), err.errno, None)]
    for entry in entries:
        try:
            entry.name.encode("utf-8")
        except UnicodeEncodeError:  # a table of text cannot hold the name's raw bytes
            shown = os.fsencode(entry.name).decode("utf-8", "backslashreplace")
            out.append(("error", _join(rel, shown), None, "Name is not UTF-8", None, None))
            continue
        path = _join(rel, entry.name)
        try:
            if entry.is_symlink() and not follow:
                out.append(("error", path, None, "Not following symlinks", None, None))
                continue
            st = os.stat(entry.path) if follow else entry.stat(follow_symlinks=False)
        except OSError as err:
            out.append(("error", path, None, err.strerror or str(err), err.errno, None))
            continue
        if stat.S_ISDIR(st.st_mode):
            key = f"{st.st_dev}:{st.st_ino}"
            if key in ancestors:
                out.append(("error", path, None, "Symlink loop", errno_codes.ELOOP, None))
            else:
                out.append(("dir", path, None, None, None, [*ancestors, key]))
        elif stat.S_ISREG(st.st_mode):
            out.append(("file", path, st.st_mtime_ns // 1_000_000, None, None, None))
        else:
            out.append(("error", path, None, "Not a regular file", None, None))
    return out


def _lister(root: str, follow: bool) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows: list[tuple] = []
            for rel, ancestors in zip(batch["path"], batch["ancestors"]):
                rows.extend(_list_one(root, rel, list(ancestors) if ancestors is not None else [], follow))
            yield pd.DataFrame(rows, columns=[f.name for f in _ENTRY.fields])

    return run


def file_inventory(spark: SparkSession, media_root: str, follow_symlinks: bool = False, partitions: int | None = None) -> DataFrame:
    """Every regular file under ``media_root`` with its mtime, plus error rows.

    Columns: path (relative, '/'-separated), mtime_ms, error, errno. A missing or
    unreadable root is one error row; a root that is a file is one file row.
    """
    shared_dir(spark)
    root = media_root.rstrip("/") or "/"
    parts = partitions or spark.sparkContext.defaultParallelism
    try:
        st = os.stat(root) if follow_symlinks else os.lstat(root)
    except OSError as err:
        return spark.createDataFrame([("", None, err.strerror or str(err), err.errno)], schemas.INVENTORY)
    if stat.S_ISREG(st.st_mode):
        return spark.createDataFrame([("", st.st_mtime_ns // 1_000_000, None, None)], schemas.INVENTORY)
    level = spark.createDataFrame([("", [f"{st.st_dev}:{st.st_ino}"])], _LEVEL)
    found: list[DataFrame] = []
    while True:
        listed = level.repartition(parts).mapInPandas(_lister(root, follow_symlinks), _ENTRY).checkpoint(eager=True)
        found.append(listed.filter(F.col("kind") != "dir").select("path", "mtime_ms", "error", "errno"))
        level = listed.filter(F.col("kind") == "dir").select("path", "ancestors")
        if level.isEmpty():
            break
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out


# ---------------------------------------------------------------- extraction

_RESULT = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("mtime_ms", T.LongType()),
        T.StructField("playable", T.BooleanType()),
        T.StructField("duration", T.LongType()),
        T.StructField("tags", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
        T.StructField("error", T.StringType()),
    ]
)

# RIFF INFO chunk ids and the tag keys they fill.
WAV_INFO_TAGS = {
    b"INAM": "title",
    b"IART": "artist",
    b"IPRD": "album",
    b"ICRD": "date",
    b"IGNR": "genre",
    b"ICMT": "comment",
    b"ITRK": "track_no",
}


def _riff_info(fh: BinaryIO) -> dict[str, list[str]]:
    """Tags of all INFO lists of an open WAV file, wherever they stand; audio is skipped, not read."""
    tags: dict[str, list[str]] = {}
    at = 12
    while True:
        fh.seek(at)
        header = fh.read(12)
        if len(header) < 8:
            return tags
        size = struct.unpack("<I", header[4:8])[0]
        if header[:4] == b"LIST" and header[8:12] == b"INFO":
            body, j = fh.read(size - 4), 0
            while j + 8 <= len(body):
                key, length = body[j : j + 4], struct.unpack("<I", body[j + 4 : j + 8])[0]
                value = body[j + 8 : j + 8 + length].rstrip(b"\x00").decode("utf-8", "replace")
                if key in WAV_INFO_TAGS:
                    tags.setdefault(WAV_INFO_TAGS[key], []).append(value)
                j += 8 + length + (length & 1)
        at += 8 + size + (size & 1)


def wav_extractor(full_path: str) -> tuple[bool, int | None, dict[str, list[str]]]:
    """(playable, duration_ms, tags) of a file; non-WAV files are not playable."""
    with open(full_path, "rb") as fh:
        head = fh.read(12)
        if head[:4] != b"RIFF" or head[8:12] != b"WAVE":
            return False, None, {}
        with wave.open(full_path, "rb") as w:
            duration = (w.getnframes() * 1000) // w.getframerate()
        return True, duration, _riff_info(fh)


class LimitReached(Exception):
    """A file was given up because reading it took longer than the limit."""


# The reading process is sent so many files at once and reports after so many seconds at the latest, unless
# one file takes longer, so that small files share a message.
FILES_AT_ONCE, REPORT_SECONDS = 256, 0.01


def _attempt(read: Callable[[str], object], path: str) -> tuple[object | None, str | None]:
    """The result of reading ``path``, or what went wrong."""
    try:
        return read(path), None
    except Exception as err:  # one bad file must not stop the job
        return None, f"{type(err).__name__}: {err}"


def _serve(pipe, read, position) -> None:
    def packed(path: str) -> bytes:
        return pickle.dumps(read(path))  # a result that cannot be sent is its own file's failure

    while True:
        paths = pipe.recv()
        results, reported = [], time.monotonic()
        for n, path in enumerate(paths):
            position.value = n
            results.append(_attempt(packed, path))
            if n + 1 == len(paths) or time.monotonic() - reported >= REPORT_SECONDS:
                pipe.send(results)
                results, reported = [], time.monotonic()


class LimitedReader:
    """Runs ``read`` in a child process, which is ended if a file takes longer than the limit.

    No signal or thread can stop a read that hangs inside the system or a decoder; ending its process can.
    The child serves file after file and is only replaced after it was ended or died. The few files that it
    had read since its last report are then read again.
    """

    def __init__(self, read: Callable[[str], tuple], limit_ms: int):
        self.read, self.limit_ms = read, limit_ms
        self.child = None
        self.position = multiprocessing.RawValue("q")  # the file that the child is at

    def __call__(self, paths: list[str]) -> list[tuple[tuple | None, str | None]]:
        """The result of reading each path, or what went wrong."""
        found: list[tuple] = []
        while len(found) < len(paths):
            start = len(found)
            results, position, error = self._read(paths[start : start + FILES_AT_ONCE])
            found += [(data and pickle.loads(data), failure) for data, failure in results]
            if error:
                found += [*self(paths[len(found) : start + position]), (None, error)]
        return found

    def _read(self, paths: list[str]) -> tuple[list[tuple[bytes | None, str | None]], int, str | None]:
        """What the child reported, which path it came to, and what went wrong there if it was ended or died."""
        self.position.value = 0
        if self.child is None:
            context = multiprocessing.get_context("fork")
            self.pipe, theirs = context.Pipe()
            self.child = context.Process(target=_serve, args=(theirs, self.read, self.position), daemon=True)
            self.child.start()
            theirs.close()
        results: list[tuple] = []
        try:
            self.pipe.send(paths)
            while len(results) < len(paths):
                in_time, position = self.pipe.poll(self.limit_ms / 1000 + REPORT_SECONDS), self.position.value
                # A late file is reported before the next one begins, so without a report it is still the one at hand.
                if not in_time and not self.pipe.poll():
                    self.close()
                    return results, position, f"{LimitReached.__name__}: not read within {self.limit_ms} ms"
                results += self.pipe.recv()
        except (EOFError, OSError):
            self.close()
            return results, self.position.value, "ChildDied: the reading process ended by itself"
        return results, len(paths), None

    def close(self) -> None:
        if self.child is not None:
            self.child.kill()
            self.child.join(1)  # a process stuck in the system may outlive its end; nothing waits for it
            self.pipe.close()
            self.child = None


def _extract_batches(media_root: str, extractor, limit_ms: int | None) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        limited = None if limit_ms is None else LimitedReader(extractor, limit_ms)
        try:
            for batch in batches:
                paths = [os.path.join(media_root, path) for path in batch["path"]]
                found = limited(paths) if limited else [_attempt(extractor, path) for path in paths]
                rows = [(path, mtime, *(data or (None, None, None)), error) for path, mtime, (data, error) in zip(batch["path"], batch["mtime_ms"], found)]
                yield pd.DataFrame(rows, columns=[f.name for f in _RESULT.fields])
        finally:
            if limited:
                limited.close()

    return run


def extract_metadata(
    plan: DataFrame, media_root: str, extractor=wav_extractor, partitions: int | None = None, limit_ms: int | None = None
) -> DataFrame:
    """Run ``extractor`` on every planned file (columns path, mtime_ms).

    Returns path, mtime_ms, playable, duration, tags and error. The plan is spread
    over ``partitions`` tasks so slow files do not serialise the job. With ``limit_ms`` a file
    that takes longer is given up and reported, and the files after it are read as usual.
    """
    parts = partitions or plan.sparkSession.sparkContext.defaultParallelism
    spread = plan.select("path", "mtime_ms").repartition(parts, "path")
    return spread.mapInPandas(_extract_batches(media_root, extractor, limit_ms), _RESULT)


def read_outcomes(results: DataFrame) -> DataFrame:
    """(path, outcome) of extracted files: 'timeout' if given up at the limit, 'failed' or 'done'."""
    given_up = F.col("error").startswith(f"{LimitReached.__name__}:")
    return results.select("path", F.when(given_up, F.lit("timeout")).when(F.col("error").isNotNull(), F.lit("failed")).otherwise(F.lit("done")).alias("outcome"))
