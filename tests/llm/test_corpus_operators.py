"""The corpus operators against plain Python on small rows; all texts and credentials are made up for the tests."""

import gc
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tunevault import session
from tunevault.llm import (
    components, decontamination, languages, near_duplicates, quality, secret_scan, similar_vectors, token_counts, token_packing, toxicity,
    web_archive,
)
from tunevault.llm.batches import map_texts
from tunevault.session import shared_dir

SCHEMA = "doc_id long, text string, size string, score string"
ODD = [None, "", " \n ", "ÉCOLE été's  42!!", "a<|endoftext|>b  c", "x" * 5000, "tab\tand\x1cmark end", "日本語 текст 🙂", "one two", "one two"]


def words(seed, n):
    draw = random.Random(seed)
    return [draw.choice("river stone cloud amber wolf lantern mirror seven paper violet engine harbour".split()) + draw.choice("aeiou") for _ in range(n)]


def frame(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    shared_dir(spark)
    return spark.createDataFrame([(i, t, "s", None) for i, t in enumerate(texts)], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_library(spark):
    path = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = {r["doc_id"]: r for r in token_counts.count_tokens(frame(spark, ODD), path).collect()}
    for i, text in enumerate(ODD):
        assert got[i]["n_tokens"] == len(library.encode(text or "", add_special_tokens=False).ids)
        assert got[i]["n_bytes"] == len((text or "").encode())


def test_packing_keeps_every_token_once(spark):
    path = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = ODD + [" ".join(words(i, 10 * i)) for i in range(30)]
    rows = token_packing.pack_documents(frame(spark, texts), path, capacity=64).collect()
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(bytes(r["ids"]) for r in pieces), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert all(r["ids_crc32"] == zlib.crc32(bytes(r["ids"])) for r in pieces)
    sequences = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(sequences.values()) <= 64
    assert sum(sequences.values()) > 0.85 * 64 * len(sequences)


def test_workers_let_go_of_the_encoder_after_packing(spark):
    docs = frame(spark, ["some words"] * 64).repartition(16)
    token_packing.pack_documents(docs, tokenizer("word_bpe_49k.json")).count()

    def encoders():
        return lambda texts: ({"n": [sum(isinstance(x, token_packing.ChunkEncoder) for x in gc.get_objects())] * len(texts)}, None)

    assert {r["n"] for r in map_texts(docs, encoders, "n int").collect()} == {0}


def test_a_kept_text_is_sent_once(spark):
    docs = frame(spark, ["one", None, "three"])
    got = map_texts(docs, lambda: lambda texts: ({"n": [len(t or "") for t in texts]}, None), "n int", keep=("text", "doc_id"))
    assert [tuple(r) for r in got.orderBy("doc_id").collect()] == [("one", 0, 3), (None, 1, 0), ("three", 2, 5)]
    sent = got._jdf.queryExecution().analyzed().children().head().output()
    assert sent.size() == 2


def test_packing_ids_equal_the_library_on_odd_texts():
    with open(tokenizer("word_bpe_49k.json"), encoding="utf-8") as handle:
        encoder = token_packing.ChunkEncoder(handle.read(), cache_entries=12)
    texts = ["Don't I'LL x'S", "'sa ''s 'd'd''ll", "Straße, ẞß enß.", "ÀÉ'Ré!é÷×ß ÿŸ", "ＡＢ１２ 12ab34", "İ! ſ'ſ K's", "e\u0301a\u0301! A\u0301b", "µªº¿", "x\x00y\x7f", " a b\x85c\u00a0d\u200be", "क़! 夜の川", "a\x1cb", "a<|endoftext|>b", ""]
    for text in [*texts, " ".join(texts), "\n".join(texts[:4])]:
        assert encoder.encode(text) == encoder.ids(text)


def test_secrets_and_redaction(spark):
    key = "AKIA" + "Q7" * 8
    texts = [None, "", f"é password = 'hunter22' and {key}.", "token: abc", "run " + "0f" * 12 + " end", "TOKEN=abcdef TOKEN=abcdef"]
    found = {r["doc_id"]: [(s["kind"], s["start"], s["stop"]) for s in r["secrets"]] for r in secret_scan.find_secrets(frame(spark, texts)).collect()}
    assert found == {0: [], 1: [], 2: [("assign", 2, 22), ("access", 28, 48)], 3: [], 4: [("hex", 4, 28)], 5: [("assign", 0, 12), ("assign", 13, 25)]}
    clean = {r["doc_id"]: r["text"] for r in secret_scan.redact_secrets(frame(spark, texts)).collect()}
    assert clean[0] is None and clean[2] == "é [secret]' and [secret]." and clean[3] == "token: abc" and clean[5] == "[secret] [secret]"


def test_automaton_prefers_the_format_it_learned():
    draw = random.Random(3)
    hexadecimal = ["".join(draw.choice("0123456789abcdef") for _ in range(18)) for _ in range(200)]
    ordinary = ["-".join(words(i, 3)) for i in range(200)]
    formats = {"hex": secret_scan.infer_automaton(hexadecimal[:150]), "ordinary": secret_scan.infer_automaton(ordinary[:150])}
    assert all(secret_scan.best_format(formats, v, 1.0) == "hex" for v in hexadecimal[150:])
    assert not any(secret_scan.best_format(formats, v, 1.0) for v in ordinary[150:])


def test_keys_without_a_keyword_are_found(spark):
    # Made-up keys and addresses.
    draw = random.Random(15)
    key = lambda: "".join(draw.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(40))
    page = lambda i: "/".join(words(i, 3)) + f"/page-{i}"
    texts = [f"see {page(i)} and {page(i + 5000)} now" + (f" secret = {key()}" if i % 4 == 0 else "") for i in range(1200)]
    planted = [f"see {page(i)} then {key()} end" for i in range(9000, 9040)]
    found = {r["doc_id"]: [s for s in r["secrets"] if not s["rule"]] for r in secret_scan.find_secrets(frame(spark, texts + planted)).collect()}
    assert sum(len(found[i]) for i in range(1200)) <= 12
    hits = [s for i in range(40) for s in found[1200 + i] if planted[i][s["start"] : s["stop"]].isalnum()]
    assert len(hits) >= 36


def test_formats_are_learned_from_every_credential(spark):
    # Made-up passwords; more than a sample of 2,000 would hold.
    draw = random.Random(16)
    values = sorted({"".join(draw.choice("abcxyzABCXYZ0189+/") for _ in range(draw.randint(6, 90))) for _ in range(2600)})
    texts = [f"password={value} https://example.org/{'/'.join(words(i, 3))}" for i, value in enumerate(values)]
    learned = secret_scan.train_formats(frame(spark, texts).repartition(3))
    assert learned["assign"].rows == secret_scan.infer_automaton(values).rows


def test_viterbi_equals_every_path():
    scores = np.random.default_rng(4).normal(size=(9, 2))
    labels = languages.viterbi(scores, np.array([4, 0, 5]), 0.7)
    for start, end in ((0, 4), (4, 9)):
        n = end - start
        value = lambda path: sum(scores[start + i, p] for i, p in enumerate(path)) - 0.7 * sum(a != b for a, b in zip(path, path[1:]))
        best = max((tuple(k >> i & 1 for i in range(n)) for k in range(2**n)), key=value)
        assert tuple(labels[start:end]) == best


def test_languages_of_odd_and_mixed_texts(spark):
    known = [(i, t, lang) for i, (t, lang) in enumerate([("the house and the garden with this", "en"), ("das haus und der garten nicht mit", "de")] * 20)]
    asked = [(100, None, None), (101, "12 !!", None), (102, "the house with this garden", "de"), (103, "the house and the garden " * 5 + "und das haus nicht " * 3, None)]
    docs = spark.createDataFrame(known + asked, "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in languages.label_languages(docs, F.col("doc_id") < 100).collect()}
    assert [got[i]["lang_pred"] for i in (100, 101, 102, 103)] == ["und", "und", "en", "en"]
    assert [s["lang"] for s in got[103]["spans"]] == ["en", "de"]


def test_text_functions_get_few_texts_at_once(spark):
    sizes = lambda: lambda texts: ({"size": [len(texts)] * len(texts)}, None)
    got = map_texts(frame(spark, ["text"] * 3000).coalesce(1), sizes, "size int").collect()
    assert len(got) == 3000 and max(r["size"] for r in got) <= 256


def test_lexicon_automaton_equals_edit_distance():
    terms = {"idiot": 1, "vequ*": 0, "scum": 0}
    automaton = toxicity.LexiconAutomaton(terms)

    def one_edit(a, b):
        splits = [(b[:i], b[i:]) for i in range(len(b) + 1)]
        return any(a in (l + r[1:], ) or (len(a) == len(b) and r and a[: len(l)] == l and a[len(l) + 1 :] == r[1:]) for l, r in splits) or any(
            b == a[:i] + a[i + 1 :] for i in range(len(a)))

    for word in ["idiot", "idoit", "idi0t", "idiots", "diot", "iidiot", "idio", "vequx", "veqx", "scum", "scam", "", "idiotic"]:
        expected = "vequ*" if word.startswith("vequ") else "scum" if word == "scum" else "idiot" if word == "idiot" or one_edit(word, "idiot") else None
        found = automaton.match(word)
        assert (found and found[1]) == expected, word


def test_disguised_terms_are_found_in_texts():
    finder = toxicity.TermFinder({"idiot": 1, "moron": 1, "scum": 0})
    for word in ["idi0t", "(id*ot!)", "m0ron,", "1diot", "mor-on", "idi_ot"]:
        assert [h[2] for h in finder.find(f"you {word} there")] == [1], word
    for word in ["moron-like", "scum/dirt", "scum2", "«idiot»"]:
        assert [h[2] for h in finder.find(f"you {word} there")] == [0], word
    assert finder.find("1998 -- ... don't id-card r0n") == []


def test_a_clean_word_near_a_term_does_not_stop_its_misspellings(spark):
    # Made-up insults and clean sentences.
    toxic = [f"{' '.join(words(i, 6))} you loser" for i in range(40)]
    clean = [f"{' '.join(words(i, 6))} come closer" for i in range(40, 80)]
    asked = ["what a l0ser", "a step closer", "such a looser"]
    labels = spark.createDataFrame([(i, int(i < 40)) for i in range(80)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(frame(spark, toxic + clean + asked), labels, F.lit(True)).filter("doc_id >= 80")
    assert [r["predicted"] for r in scored.orderBy("doc_id").collect()] == [1, 0, 1]


def test_terms_of_a_rare_language_are_learned(spark):
    # Made-up insults: one toxic text in a hundred is in the second language.
    insult = lambda i: "verkku olet" if i % 100 == 0 else "you moron"
    texts = [f"{' '.join(words(i, 6))} {insult(i)}" for i in range(1000)] + [" ".join(words(i, 8)) for i in range(1000, 2000)]
    labels = spark.createDataFrame([(i, int(i < 1000)) for i in range(2000)], "doc_id long, toxic int")
    terms = toxicity.train_lexicon(frame(spark, texts), labels, F.lit(True))[0]
    assert "moron" in terms and {"verkku", "olet"} & set(terms)


def test_only_labelled_texts_are_read_to_learn_a_lexicon(spark, monkeypatch):
    read = []

    def counted(df, *args, **more):
        read.append(df.count())
        return map_texts(df, *args, **more)

    # Made-up insults and clean sentences; one text is null, one label comes twice, and half of the texts have none.
    texts = [f"{' '.join(words(i, 6))} {'you loser' if i < 40 else 'come closer'}" for i in range(79)] + [None] + [f"a looser {w}" for w in words(9, 80)]
    labels = spark.createDataFrame([(i, int(i < 40)) for i in [*range(80), 3]], "doc_id long, toxic int")
    monkeypatch.setattr(toxicity, "map_texts", counted)
    learned = toxicity.train_lexicon(frame(spark, texts), labels, F.lit(True))
    assert "loser" in learned[0] and "closer" in learned[2] and max(read) == 81
    # Labels too many to send to the texts teach the same.
    monkeypatch.setattr(session, "MOST_SENT_BYTES", 0)
    assert toxicity.train_lexicon(frame(spark, texts), labels, F.lit(True)) == learned and max(read) == 160


def test_quoted_terms_weigh_less():
    finder = toxicity.TermFinder({"moron": 0})
    assert toxicity.strongest_kind(finder.find("you are a moron")) == "plain"
    assert toxicity.strongest_kind(finder.find('they wrote "moron" on it')) == "quoted"


def test_a_rare_language_keeps_its_letter_groups(spark):
    # Made-up languages: thirty with many long texts, and one with three short ones.
    def word(language, draw):
        letters = random.Random(language).sample("abcdefghijklmnopqrstuvwxyz", 8)
        return "".join(draw.choice(letters) for _ in range(6))

    def text(language, seed, n):
        draw = random.Random(seed)
        return " ".join(word(language, draw) for _ in range(n))

    rows = [(i, text(i % 30, i, 80), f"l{i % 30}") for i in range(600)] + [(600 + i, text(99, i, 8), "rare") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    names, grams, *_ = languages.train_languages(docs, F.lit(True), grams_per_language=40)
    assert len(names) == 31 and "rare" in names and len(grams) <= 31 * 40
    asked = docs.unionByName(spark.createDataFrame([(700, text(99, 77, 30), None)], docs.schema))
    assert languages.label_languages(asked, F.lit(True)).filter("doc_id = 700").first()["lang_pred"] == "rare"


def test_only_terms_between_a_mark_and_its_closing_mark_are_quoted():
    # Made-up sentences.
    finder = toxicity.TermFinder({"moron": 0})
    long = "one two three four five six seven eight"
    for text in [f'"{long} moron {long}", they read', "(«you moron»)", "„du moron“ stand dort", '"a ‘small’ moron" again']:
        assert [h[3] for h in finder.find(text)] == [True], text
    for text in ['He said "hi" then you moron "bye" now', "I said you moron get out", 'a 12" disc you moron', '"never closed you moron', '" moron']:
        assert [h[3] for h in finder.find(text)] == [False], text


def test_words_around_a_term_are_weighed(spark):
    # Made-up insults, and clean texts that explain the word.
    toxic = [f"{' '.join(words(i, 6))} you blockhead {' '.join(words(-i, 6))}" for i in range(1, 301)]
    clean = [f"{' '.join(words(i, 6))} the term blockhead means {' '.join(words(-i, 6))}" for i in range(301, 313)]
    plain = [" ".join(words(i, 12)) for i in range(313, 613)]
    asked = ["get out you blockhead now", "here the term blockhead means a fool", "the term blockhead means you - now go away and leave us you blockhead"]
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(612)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(frame(spark, toxic + clean + plain + asked), labels, F.lit(True)).filter("doc_id >= 612")
    rows = scored.orderBy("doc_id").collect()
    assert [r["predicted"] for r in rows] == [1, 0, 1]
    assert 0.02 < rows[1]["score"] < 0.7 < rows[0]["score"] < 1


def test_learned_shares_do_not_depend_on_the_sample_size(spark):
    # Made-up texts: one in ten is good, one in twenty toxic without a word that tells.
    draw = random.Random(12)
    good, bad = words(13, 400), [w[::-1] for w in words(14, 400)]
    texts = [" ".join(draw.choice(good if draw.random() < (0.6 if i % 10 == 0 else 0.4) else bad) for _ in range(120)) for i in range(3000)]
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(3000)], "doc_id long, quality int").cache()
    docs = frame(spark, texts).cache()
    means = []
    for per_class in (3000, 250):
        *dictionaries, slope, intercept = quality.train_quality(docs, labels, F.lit(True), per_class)
        difference = quality.SizeDifference(*dictionaries)
        means.append(np.mean([quality.sigmoid(slope * difference(t) + intercept) for t in texts]))
    assert abs(means[0] - 0.1) < 0.04 and abs(means[1] - 0.1) < 0.04

    toxic = labels.select("doc_id", F.when(F.col("doc_id") % 20 == 0, 1).otherwise(0).alias("toxic"))
    shares = [toxicity.train_lexicon(docs, toxic, F.lit(True), n)[1]["none"] for n in (3000, 100)]
    assert abs(shares[0] - shares[1]) < 0.02


def test_learned_scores_without_labels_are_defined(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = frame(spark, ODD)
    assert {r["score"] for r in quality.score_quality(docs, labels, F.lit(True)).collect()} == {0.5}
    assert {r["predicted"] for r in toxicity.score_toxicity(docs, labels, F.lit(True)).collect()} == {0}


def test_dart_signatures_estimate_weighted_similarity():
    draw = np.random.default_rng(5)
    ids, a, b = draw.integers(1, 2**62, 60).astype(np.uint64), draw.integers(1, 5, 60).astype(float), draw.integers(1, 5, 60).astype(float)
    signature = near_duplicates.dart_signatures(np.concatenate([ids, ids]), np.concatenate([a, b]), np.array([60, 60]), 2000)
    assert abs((signature[0] == signature[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.05


def test_near_duplicate_classes(spark):
    base = words(6, 60)
    edited, other = [*base[:30], "changed", *base[31:]], words(7, 60)
    texts = [" ".join(base), " ".join(other), " ".join(edited), " ".join(base), None, None, "", ""]
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicates(frame(spark, texts)).collect()}
    assert got == {0: 0, 1: 1, 2: 0, 3: 0, 4: 4, 5: 5, 6: 6, 7: 6}
    kept = near_duplicates.drop_near_duplicates(frame(spark, texts))
    assert kept.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 4, 5, 6]


def test_shared_shingles_equal_set_intersections():
    draw = np.random.default_rng(8)
    sets = [np.unique(draw.integers(0, 50, 20)) for _ in range(6)]
    assert near_duplicates.shared_shingles(sets)[0, 1:].tolist() == [len(np.intersect1d(sets[0], s)) for s in sets[1:]]


def test_decontamination_finds_items_in_long_documents(spark):
    item = " ".join(words(9, 20))
    texts = [" ".join(words(10, 3000)) + " " + item.upper() + ". " + " ".join(words(11, 500)), " ".join(words(12, 800)), item[: len(item) // 2], None, ""]
    items = spark.createDataFrame([(1, item), (2, "too short"), (3, None)], "item_id long, text string")
    assert [(r["doc_id"], r["item_id"], r["containment"]) for r in decontamination.find_items(frame(spark, texts), items).collect()] == [(0, 1, 1.0)]
    assert decontamination.find_items(frame(spark, texts), items.limit(0)).count() == 0
    assert sorted(r["doc_id"] for r in decontamination.drop_contaminated(frame(spark, texts), items).collect()) == [1, 2, 3, 4]


def test_short_items_are_found_word_for_word(spark):
    texts = ["So it was too, short!", "too very short", "short", None, "", "a b c d e", "Too short? too short."]
    items = spark.createDataFrame([(1, "Too short"), (2, "short"), (3, "b c d e"), (4, ""), (5, "..."), (6, None)], "item_id long, text string")
    found = decontamination.find_items(frame(spark, texts), items).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(0, 1), (0, 2), (1, 2), (2, 2), (5, 3), (6, 1), (6, 2)]
    assert {(r["shared"], r["shingles"], r["containment"]) for r in found} == {(1, 1, 1.0)}
    assert decontamination.drop_contaminated(frame(spark, texts), items).count() == len(texts)


def test_found_items_equal_brute_force(spark):
    passages = [" ".join(words(700 + i, 6 + 9 * i)) for i in range(12)]
    cut = lambda text, share: " ".join(text.split()[: int(len(text.split()) * share)])
    texts = [" ".join(words(800 + i, 40 * i)) + " " + cut(passages[i % 12], (1, 0.9, 0.7)[i % 3]) + " " + " ".join(words(900 + i, 30)) for i in range(36)]
    runs = lambda text: {tuple(text.split()[i : i + 5]) for i in range(len(text.split()) - 4)}
    share = lambda text, item: len(runs(text) & runs(item)) / len(runs(item))
    items = spark.createDataFrame(list(enumerate(passages)), "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in decontamination.find_items(frame(spark, texts), items).collect()}
    assert got == {(d, i) for d, text in enumerate(texts) for i, item in enumerate(passages) if share(text, item) >= 0.8} != set()


def test_similar_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(13)
    centres = draw.normal(size=(12, 16))
    vectors = [(centres[i % 12] + 0.12 * draw.normal(size=16)).tolist() for i in range(120)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(200, None, 0), (201, [0.0] * 16, 0), (202, [float("nan")] * 16, 1), (203, vectors[0], None), (204, vectors[0], 0), (205, [None] * 16, 0)]
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in similar_vectors.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    usable = [*range(120), 204]
    units = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows if i in usable}
    label = {i: lab for i, _, lab in rows}
    links = {i: [j for j in usable if j != i and label[i] == label[j] and units[i] @ units[j] >= 0.98] for i in usable}
    for i in usable:
        seen, todo = {i}, [i]
        while todo:
            new = set(links[todo.pop()]) - seen
            seen |= new
            todo += new
        assert got[i] == (len(links[i]), min(seen))
    assert all(got[i] == (0, i) for i in (200, 201, 202, 203, 205))


def test_components_of_a_long_chain(spark):
    shared_dir(spark)
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (7, 7)], "x long, y long")
    got = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(41)}, 99: 99, 100: 99}


def test_web_records_refer_to_their_response(spark, tmp_path):
    page = '<html lang="en"><head><title>A &amp; B</title><script>var t="<p>";</script></head><body><p>One&nbsp;two<br>three</p><!-- no --></body></html>'
    pages = spark.createDataFrame([(1, "http://example.org/", page), (2, None, None)], "page_id long, url string, html string")
    responses = web_archive.response_records(pages, "2026-01-01T00:00:00Z")
    records = web_archive.derive_records(responses)
    source = {r["page_id"]: r["record_id"] for r in responses.collect()}
    got = {(r["page_id"], r["record_type"]): r for r in records.collect()}
    assert len(got) == 4 and all(r["refers_to"] == source[i] for (i, _), r in got.items())
    assert got[1, "conversion"]["block"] == "One two\nthree" and got[2, "conversion"]["block"] == ""
    assert got[1, "metadata"]["related_id"] == got[1, "conversion"]["record_id"] and "title: A & B" in got[1, "metadata"]["block"]
    web_archive.write_warc(records.filter("page_id = 1 and record_type = 'conversion'"), str(tmp_path / "out"))
    import gzip
    data = b"".join(gzip.open(p).read() for p in (tmp_path / "out").glob("*.gz"))
    head, body = data.split(b"\r\n\r\n", 1)
    length = int(dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])[b"Content-Length"])
    assert head.startswith(b"WARC/1.1") and body == b"One two\nthree\r\n\r\n" and length == len(body) - 4


@pytest.mark.parametrize("operator", ["near", "tokens", "secrets", "items"])
def test_empty_tables_give_no_rows(spark, operator):
    docs = frame(spark, ["x"]).limit(0)
    items = spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string")
    run = {
        "near": lambda: near_duplicates.near_duplicates(docs),
        "tokens": lambda: token_counts.count_tokens(docs, tokenizer("byte_bpe_50k.json")),
        "secrets": lambda: secret_scan.find_secrets(docs),
        "items": lambda: decontamination.find_items(docs, items),
    }
    assert run[operator]().count() == 0
