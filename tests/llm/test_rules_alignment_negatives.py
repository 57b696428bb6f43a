"""Quality rules, token alignment and hard negatives against plain Python; all rows are made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tunevault.llm import hard_negatives, line_quality, token_alignment
from tunevault.session import shared_dir

ODD = [
    None, "", " \n ", "ÉCOLE été's  42!!", "a<|endoftext|>b  c", "x" * 5000, "tab\tand\x1cmark end", "日本語 текст 🙂",
    "one two\r\nthree", "trail  ", "▁x", " a\n\n  b　c \x00", "one two", "one two", "# a #\n\n# a #\n#a#",
]


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choice("river stone cloud amber wolf lantern mirror seven paper violet engine harbour".split()) + draw.choice("aeiou") for _ in range(n))


def documents(spark, rows):
    """Documents with columns whose names the operators use themselves."""
    shared_dir(spark)
    return spark.createDataFrame([(i, t, s, "x", 1.5) for i, (t, s) in enumerate(rows)], "doc_id long, text string, source string, row string, kept double")


# ---------------------------------------------------------------- quality rules


def expected_counts(text):
    text = text or ""
    word = r"[^\x20\x09-\x0D]+"
    words = re.findall(word, text)
    lines = [line for line in text.split("\n") if re.search(word, line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def plain(line):
    """A line as boilerplate is compared: lower case, one mark for numbers, single spaces."""
    return re.sub(r"[^\w\n]+|_+", " ", re.sub(r"\d+", "0", line.lower())).strip()


def test_rules_equal_plain_python(spark):
    menu = "Home | About | Page 7\nRead more: 12 comments"
    texts = [(t, "a") for t in ODD]
    texts += [(prose(i, 80) + "\n" + menu.replace("7", str(i)) + "\n" + prose(i + 100, 30), "a") for i in range(6)]
    texts += [(prose(50 + i, 25) + "\n" + "\n".join(prose(200 + k, 6) for k in range(8)), "b") for i in range(6)]
    texts += [(prose(99, 90) + "\n" + prose(98, 60), "c")] * 9  # copies are one text
    texts += [(prose(5, 20) + " " + prose(5, 20) + " " + prose(6, 30), None), (prose(7, 30) + " " + prose(7, 30), None)]
    most = 3
    got = {r["doc_id"]: r for r in line_quality.filter_lines(documents(spark, texts), most_texts=most).collect()}
    assert len(got) == len(texts)
    holders = Counter()
    for text, host in {(t or "", s) for t, s in texts}:
        holders.update({(host, plain(line)) for line in text.split("\n") if line.strip(" \t\x0b\f\r")})
    for i, (text, host) in enumerate(texts):
        counts = expected_counts(text)
        assert tuple(got[i][c] for c in line_quality.COUNTS) == counts, text
        lines = (text or "").split("\n")
        removed = [k for k, line in enumerate(lines) if line.strip(" \t\x0b\f\r") and holders[host, plain(line)] > most]
        assert got[i]["removed_lines"] == removed
        lost = sum(len(lines[k].split()) for k in removed)
        failed = counts[0] < 50 or 100 * counts[4] > 50 * counts[0]
        assert (got[i]["base_failed"], got[i]["kept"]) == (failed, not failed and lost <= counts[0] / 2)
    kept = [got[i]["kept"] for i in range(len(texts))]
    assert any(got[i]["removed_lines"] and kept[i] for i in got) and all(kept[-11:-2])
    assert any(not kept[i] and not got[i]["base_failed"] for i in got)


def test_removed_lines_leave_the_text(spark):
    rows = [("a\nb\nc\nd", [1, 2]), ("a\nb", []), ("a\nb", [0, 1]), (None, []), ("\na\n", [1])]
    df = spark.createDataFrame(rows, "text string, removed_lines array<int>")
    assert [r["text"] for r in line_quality.without_lines(df).collect()] == ["a\nd", "a\nb", "", None, "\n"]


def test_rules_of_an_empty_table_and_a_long_text(spark):
    docs = documents(spark, [("tick " * 200_000, "a")])
    assert line_quality.filter_lines(docs.filter("doc_id < 0")).count() == 0
    row = line_quality.filter_lines(docs).first()
    assert (row["n_words"], row["n_repeat_words"], row["kept"]) == (200_000, 200_000, False)


# ---------------------------------------------------------------- token alignment


def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def expected_groups(texts):
    """Groups of (first ids, second ids) per text by both libraries and a walk over common ends."""
    byte_file, piece_file = vocabularies()
    first, second = Tokenizer.from_file(byte_file), sentencepiece.SentencePieceProcessor(model_file=piece_file)
    first.encode_special_tokens = True
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    letters = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in printable)}
    byte_of = {c: b for b, c in letters.items()}

    def piece(i):
        p = second.id_to_piece(i)
        return bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()

    for text in texts:
        if not text:
            yield []
            continue
        a = [(i, bytes(byte_of[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, piece(i)) for i in second.encode(text)]
        spelled = (" " + text).encode()
        if b"".join(t for _, t in a) != spelled or b"".join(t for _, t in b) != spelled:
            yield []
            continue
        ends_a, ends_b = ([sum(len(t) for _, t in side[: k + 1]) for k in range(len(side))] for side in (a, b))
        groups, i, j = [], 0, 0
        for cut in sorted(set(ends_a) & set(ends_b)):
            up_a, up_b = ends_a.index(cut) + 1, ends_b.index(cut) + 1
            groups.append(([t for t, _ in a[i:up_a]], [t for t, _ in b[j:up_b]]))
            i, j = up_a, up_b
        yield groups


@pytest.mark.parametrize("broadcast_pairs", [0, 1_000_000])
def test_alignment_equals_a_walk_over_common_ends(spark, broadcast_pairs):
    draw = random.Random(3)
    texts = ODD[:5] + ODD[6:] + [prose(i, 20) for i in range(10)] + ["".join(draw.choice("ab \n\t\r'9é日▁. ") for _ in range(30)) for _ in range(60)]
    groups = list(expected_groups(texts))
    links = [Counter((a, b) for x, y in g for a in x for b in y) for g in groups]
    counts = Counter(pair for found in links for pair in found)
    highest = {}
    for (a, _), n in counts.items():
        highest[a] = max(n, highest.get(a, 0))
    rows = token_alignment.align_tokens(documents(spark, [(t, "s") for t in texts]), *vocabularies(), broadcast_pairs=broadcast_pairs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        found, pairs = groups[r["doc_id"]], links[r["doc_id"]]
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in found)
        assert (r["n_a"], r["n_b"], r["n_groups"]) == (sum(len(x) for x, _ in found), sum(len(y) for _, y in found), len(found))
        assert r["groups_sha256"] == (hashlib.sha256(written.encode()).hexdigest() if found else "")
        assert r["n_links"] == sum(pairs.values()) and r["count_sum"] == sum(n * counts[p] for p, n in pairs.items())
        assert r["n_best"] == sum(n for p, n in pairs.items() if counts[p] == highest[p[0]])


def test_long_groups_are_counted_by_distinct_ids():
    draw = np.random.default_rng(1)
    ids_a, ids_b = draw.integers(0, 5, 300), draw.integers(0, 5, 301)
    n_a, n_b, rows = np.array([1, 299]), np.array([2, 299]), np.array([0, 0])
    keys, counts = token_alignment.id_pairs(ids_a, ids_b, n_a, n_b, rows)
    expected = Counter((int(a) << 16) | int(b) for x, y in ((ids_a[:1], ids_b[:2]), (ids_a[1:], ids_b[2:])) for a in x for b in y)
    assert dict(zip(keys.tolist(), counts.tolist())) == expected


def test_alignment_of_an_empty_table(spark):
    assert token_alignment.align_tokens(documents(spark, [("a", "s")]).filter("doc_id < 0"), *vocabularies()).count() == 0


# ---------------------------------------------------------------- hard negatives


def expected_negatives(rows):
    whole = {i: ([int(np.floor(256.0 * x)) for x in v], label) for i, v, label in rows if v and label is not None and all(x is not None and np.isfinite(x) for x in v)}
    out = set()
    for anchor, (va, label) in whole.items():
        if anchor % 4:
            continue
        scored = sorted((-sum(x * y for x, y in zip(va, v)), i, other) for i, (v, other) in whole.items() if i != anchor and len(v) == len(va))
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            window = [(i, -s) for s, i, other in scored if other != label and -30 * p <= -100 * s <= -90 * p][:10]
            out |= {(anchor, positive, rank, i, -p, s) for rank, (i, s) in enumerate(window, 1)}
    return out


@pytest.mark.parametrize("blocks", [(2048, 8192), (3, 17)])
def test_negatives_equal_brute_force(spark, blocks):
    shared_dir(spark)
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(4, 6))
    rows = [(i, (centres[i % 4] * draw.uniform(0.2, 2) + draw.normal(size=6) * 0.4).round(2).tolist(), int(i % 3)) for i in range(160)]
    rows += [(200, None, 1), (201, [1.0] * 6, None), (204, [1.0, None] * 3, 1), (208, [float("nan")] * 6, 2), (212, [], 0), (216, [0.0] * 6, 1)]
    rows += [(220, [0.5, 0.25], 1), (221, [0.5, 0.5], 1), (222, [0.2, 0.25], 2), (224, [1e9] * 6, 0), (225, [-1e8] * 6, 0), (226, [3e8] * 6, 1)]
    rows += [(300 + i, rows[i][1], (i + 1) % 3) for i in range(12)]  # equal vectors: ties
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("rank", F.lit("x"))
    found = hard_negatives.hard_negatives(df.union(df.filter("vec_id < 9")), F.col("label"), F.col("vec_id") % 4 == 0, anchor_block=blocks[0], row_block=blocks[1])
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == expected_negatives(rows)
    assert len(got) > 500


def test_bounds_hold_for_every_pair():
    draw = np.random.default_rng(2)
    a, b = np.floor(draw.normal(size=(60, 5)) * 300), np.floor(draw.normal(size=(80, 5)) * 9)
    b[:20] = a[:20] * 3
    references = hard_negatives.reference_directions(b)
    low, high = hard_negatives.score_bounds(
        hard_negatives.angles(a, references), hard_negatives.lengths(a), hard_negatives.angles(b, references), hard_negatives.lengths(b)
    )
    assert (low <= a @ b.T).all() and (a @ b.T <= high).all()
    assert (high < hard_negatives.lengths(a)[:, None] * hard_negatives.lengths(b)).mean() > 0.5


def test_negatives_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.hard_negatives(empty, F.col("label"), F.col("vec_id") % 100 == 0).count() == 0
