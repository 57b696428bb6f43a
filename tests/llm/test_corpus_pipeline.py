"""The whole corpus pipeline on a small folder of tables; texts, labels and credentials are made up for the test."""

import random
import zlib

import numpy as np
import corpus_pipeline
from tunevault.llm.jobs import PACKING_TOKENIZER, tokenizer_file
from tunevault.session import fresh_dir, shared_dir
from tokenizers import Tokenizer

WORDS = [a + b for a in "river stone cloud amber wolf lantern mirror paper violet engine".split() for b in "aeiou"]


def prose(seed, n=60):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n))


def test_pipeline_keeps_clean_documents_and_their_columns(spark):
    shared_dir(spark)
    root = fresh_dir(spark, "corpus")
    clean = [prose(i) for i in range(40)]
    toxic = [prose(100 + i, 20) + " you blockhead " + prose(200 + i, 20) for i in range(40)]
    item = prose(999, 30)
    texts = clean + toxic + [clean[0], clean[1] + " end", prose(500) + " " + item + " " + prose(501), prose(502) + " password = hunter2222", None, "", "?"]
    leak, secret, null = 82, 83, 84
    rows = [(i, t, "en", None, len(t or ""), 100 + i, "mine", "s", [i]) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, score int, predicted string, secrets string, row array<int>"
    docs = spark.createDataFrame(rows, schema)
    docs.write.parquet(f"{root}/documents.parquet")
    labels = [(i, 1, int(40 <= i < 80)) for i in range(80)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")

    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, root)
        assert kept.schema == docs.schema, name
        kept = kept.checkpoint()
    got = {r["doc_id"]: r for r in kept.collect()}
    assert sorted(got) == [*range(40), secret, null, 85, 86]
    assert got[secret]["text"] == prose(502) + " [secret]" and got[secret]["n_chars"] == len(got[secret]["text"])
    assert got[null]["text"] is None and got[85]["text"] == ""
    for i, row in got.items():
        assert (row["score"], row["predicted"], row["secrets"], row["row"]) == (100 + i, "mine", "s", [i])
        assert i == secret or row["text"] == texts[i]
    assert leak not in got

    packed = corpus_pipeline.run(spark, root).collect()
    library = Tokenizer.from_file(tokenizer_file(PACKING_TOKENIZER))
    for i, row in got.items():
        ids = np.asarray([*library.encode(row["text"] or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        assert [(r["ids_crc32"], bytes(r["ids"])) for r in packed if r["doc_id"] == i] == [(zlib.crc32(ids), ids)]
    assert {r["doc_id"] for r in packed} == set(got)
