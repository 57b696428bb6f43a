"""Folder listing and metadata extraction over trees built in a temporary folder."""

import os
import struct
import tempfile
import time

from pyspark.sql import functions as F

from tunevault.sources.filesystem import FILES_AT_ONCE, LimitedReader, extract_metadata, file_inventory, read_outcomes, wav_extractor


def listing(spark, root, follow=False):
    return sorted(tuple(r) for r in file_inventory(spark, root, follow_symlinks=follow).collect())


def test_missing_and_empty_roots(spark):
    base = tempfile.mkdtemp(prefix="tree-")
    rows = listing(spark, os.path.join(base, "missing"))
    assert len(rows) == 1 and rows[0][2] is not None
    assert listing(spark, base) == []


def test_nested_files_links_and_loops(spark):
    base = tempfile.mkdtemp(prefix="tree-")
    for rel in ("a.mp3", "d1/b.mp3", "d1/d2/c.flac"):
        os.makedirs(os.path.dirname(os.path.join(base, rel)), exist_ok=True)
        open(os.path.join(base, rel), "wb").close()
    os.utime(os.path.join(base, "a.mp3"), ns=(3_141_592_650, 3_141_592_650))
    os.symlink("a.mp3", os.path.join(base, "link.mp3"))
    os.symlink("..", os.path.join(base, "d1", "up"))
    plain = listing(spark, base)
    files = [r for r in plain if r[2] is None]
    assert [r[0] for r in files] == ["a.mp3", "d1/b.mp3", "d1/d2/c.flac"]
    assert files[0][1] == 3141
    assert sorted(r[0] for r in plain if r[2] is not None) == ["d1/up", "link.mp3"]
    followed = listing(spark, base, follow=True)
    assert [r[0] for r in followed if r[2] is None] == ["a.mp3", "d1/b.mp3", "d1/d2/c.flac", "link.mp3"]
    loops = [r for r in followed if r[2] is not None]
    assert [(r[0], r[3]) for r in loops] == [("d1/up", 40)]


def wav(duration_ms):
    fmt = struct.pack("<HHIIHH", 1, 1, 1000, 1000, 1, 8)
    body = b"WAVE" + b"fmt " + struct.pack("<I", len(fmt)) + fmt + b"data" + struct.pack("<I", duration_ms)
    return b"RIFF" + struct.pack("<I", 4 + len(body) + duration_ms) + body + b"\x80" * duration_ms


def test_extraction_reports_each_file(spark):
    base = tempfile.mkdtemp(prefix="media-")
    files = {"99.wav": wav(99), "100.wav": wav(100), "101.wav": wav(101), "notes.txt": b"text", "broken.wav": b"RIFF\x04\x00\x00\x00WAVE"}
    for name, data in files.items():
        with open(os.path.join(base, name), "wb") as fh:
            fh.write(data)
    plan = spark.createDataFrame([(n, 1) for n in files] + [("absent.wav", 1)], "path string, mtime_ms long")
    got = {r["path"]: r for r in extract_metadata(plan, base).collect()}
    assert [got[n]["duration"] for n in ("99.wav", "100.wav", "101.wav")] == [99, 100, 101]
    assert got["notes.txt"]["playable"] is False
    assert got["broken.wav"]["error"] is not None and got["broken.wav"]["playable"] is None
    assert got["absent.wav"]["error"].startswith("FileNotFoundError")


def test_tags_after_long_audio_are_read(tmp_path):
    title = b"INAM" + struct.pack("<I", 4) + b"Tide"
    info = b"LIST" + struct.pack("<I", 4 + len(title)) + b"INFO" + title
    (tmp_path / "long.wav").write_bytes(wav(20_000) + info)
    assert wav_extractor(str(tmp_path / "long.wav")) == (True, 20_000, {"title": ["Tide"]})


def test_a_name_that_is_not_utf8_is_an_error_row(spark, tmp_path):
    (tmp_path / "good.wav").write_bytes(b"")
    with open(os.path.join(os.fsencode(tmp_path), b"bad\xff.wav"), "wb"):
        pass
    rows = {r["path"]: r["error"] for r in file_inventory(spark, str(tmp_path)).collect()}
    assert rows == {"good.wav": None, "bad\\xff.wav": "Name is not UTF-8"}


def test_a_file_that_never_ends_is_given_up(spark, tmp_path):
    for name in ("a.wav", "c.wav", "z.wav"):
        (tmp_path / name).write_bytes(wav(100))
    (tmp_path / "broken.wav").write_bytes(b"RIFF\x04\x00\x00\x00WAVE")
    for name in ("b.wav", "d.wav"):
        os.mkfifo(tmp_path / name)  # nobody writes to it, so opening it never ends
    (tmp_path / "ends.wav").write_bytes(b"")

    def read(path):
        if path.endswith("ends.wav"):
            os._exit(1)  # as a decoder that crashes
        return wav_extractor(path)

    plan = spark.createDataFrame([(n, 1) for n in sorted(os.listdir(tmp_path))], "path string, mtime_ms long")
    start = time.monotonic()
    results = extract_metadata(plan, str(tmp_path), read, partitions=1, limit_ms=500).collect()
    assert time.monotonic() - start < 20
    outcomes = {r["path"]: r["outcome"] for r in read_outcomes(spark.createDataFrame([(r["path"], r["error"]) for r in results], "path string, error string")).collect()}
    done = dict.fromkeys(("a.wav", "c.wav", "z.wav"), "done")
    assert outcomes == {**done, "b.wav": "timeout", "d.wav": "timeout", "broken.wav": "failed", "ends.wav": "failed"}
    assert {r["path"]: r["duration"] for r in results if r["error"] is None} == dict.fromkeys(done, 100)


def test_small_files_share_a_message_to_the_reading_process():
    requests = []

    class Counted(LimitedReader):
        def _read(self, paths):
            requests.append(len(paths))
            return super()._read(paths)

    reader = Counted(lambda path: (True, int(path), {}), 5_000)
    names = [str(n) for n in range(2 * FILES_AT_ONCE + 1)]
    assert reader(names) == [((True, int(n), {}), None) for n in names]
    reader.close()
    assert requests == [FILES_AT_ONCE, FILES_AT_ONCE, 1]


def test_a_bad_file_changes_no_other_result_of_its_group():
    def read(path):
        if path == "hangs":
            time.sleep(60)
        if path == "crashes":
            os._exit(1)
        if path == "fails":
            raise ValueError("no header")
        if path == "slow":
            time.sleep(0.2)
        return True, 1, {"title": lambda: path} if path == "not data" else {"title": [path]}

    names = ["a", "hangs", "b", "slow", "slow", "slow", "slow", "c", "crashes", "crashes", "a", "fails", "not data", "d", "hangs"]
    reader = LimitedReader(read, 600)
    results = reader(names)
    assert reader([]) == [] and reader(["e"]) == [((True, 1, {"title": ["e"]}), None)]
    reader.close()
    bad = {"hangs": "LimitReached", "crashes": "ChildDied", "fails": "ValueError"}
    for name, (found, error) in zip(names, results, strict=True):
        if name == "not data":  # a function cannot leave its process
            assert found is None and error
        elif name in bad:
            assert found is None and error.startswith(f"{bad[name]}:")
        else:
            assert (found, error) == ((True, 1, {"title": [name]}), None)
