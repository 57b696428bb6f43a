"""Language spans of mixed-language text.

Every word gets a score per language from letter n-grams; the ranges of its letters'
scripts first rule out languages not written in them. A Viterbi pass over a text's words,
with a penalty for each change of language, labels the spans.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunevault.llm.batches import map_texts
from tunevault.llm.labelled import class_sample

# First code points of script ranges, in order; each range ends where the next begins.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "indic"), (0x0E00, "thai"), (0x0F00, "other"), (0x10A0, "georgian"),
    (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"),
    (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"),
    (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"), (0xFF66, "kana"), (0xFFA0, "other"), (0x20000, "han"),
]
_STARTS = [start for start, _ in SCRIPTS]

PER_LANGUAGE = 2_000
GRAMS_PER_LANGUAGE = 50_000
SWITCH_PENALTY = 8.0
WORD_CLIP = 6.0
WRONG_SCRIPT = -50.0
CACHE_ENTRIES = 300_000


def script_of(letter: str) -> str:
    return SCRIPTS[bisect_right(_STARTS, ord(letter)) - 1][1]


def letters_of(word: str) -> str:
    return word if word.isalpha() else "".join(filter(str.isalpha, word))


def grams_of(letters: str) -> list[str]:
    """Letter trigrams of a word with its two ends marked."""
    padded = f"<{letters.lower()}>"
    return [padded[i : i + 3] for i in range(len(padded) - 2)]


class WordScores:
    """Scores per language of words, remembered per worker. Row 0 is for words without letters."""

    def __init__(self, languages, gram_scores, unseen, scripts, cache_entries=CACHE_ENTRIES):
        self.grams = {gram: k for k, gram in enumerate(gram_scores, start=1)}
        self.gram_scores = np.array([unseen, *gram_scores.values()], np.float32)
        self.scripts = {name: np.where(allowed, 0.0, WRONG_SCRIPT) for name, allowed in scripts.items()}
        self.any_script = np.zeros(len(languages))
        self.cache_entries = cache_entries
        self.reset()

    def reset(self) -> None:
        self.rows: dict[str, int] = {}
        self.scores = np.zeros((1, len(self.any_script)), np.float32)
        self.letters = np.zeros(1, np.int64)

    def rows_of(self, texts: list[list[str]]) -> list[int]:
        """Rows of all words of ``texts``, end to end."""
        if len(self.rows) > self.cache_entries:
            self.reset()
        self._add(set().union(*texts).difference(self.rows))
        known = self.rows
        return [known[word] for words in texts for word in words]

    def _add(self, words: set[str]) -> None:
        found, starts, penalties, letters = [], [], [], []
        get, row = self.grams.get, len(self.scores)
        for word in words:
            if not (own := letters_of(word)):
                self.rows[word] = 0
                continue
            self.rows[word] = row
            row += 1
            starts.append(len(found))
            found.extend(map(get, grams_of(own), repeat(0)))
            penalties.append(self.scripts.get(script_of(own[0]), self.any_script))
            letters.append(len(own))
        if starts:
            totals = np.add.reduceat(self.gram_scores[found], starts, axis=0)
            totals = np.maximum(totals - totals.max(axis=1, keepdims=True), -WORD_CLIP) + np.array(penalties)
            self.scores = np.concatenate([self.scores, totals.astype(np.float32)])
            self.letters = np.concatenate([self.letters, letters])


def viterbi(emissions: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Best label of every word of several texts laid end to end, all texts advancing together."""
    labels = np.zeros(len(emissions), np.int16)
    if not len(emissions):
        return labels
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    descending = lengths[order]
    came_from = np.empty(emissions.shape, np.int16)
    stay = np.arange(emissions.shape[1], dtype=np.int16)
    longest = int(descending[0])
    active = np.searchsorted(-descending, -np.arange(longest), side="left")  # texts longer than t words
    best = emissions[starts[: active[0]]].astype(float)
    last = np.zeros(len(order), np.int16)
    for t in range(1, longest + 1):
        going = active[t] if t < longest else 0
        if going < len(best):
            last[going : len(best)] = best[going:].argmax(axis=1)
            best = best[:going]
        if not going:
            break
        top = best.argmax(axis=1)
        switched = best[np.arange(going), top][:, None] - penalty
        at = starts[:going] + t
        came_from[at] = np.where(best >= switched, stay, top[:, None])
        best = np.maximum(best, switched) + emissions[at]
    now = last
    for t in range(longest - 1, -1, -1):
        going = int(active[t])
        at = starts[:going] + t
        labels[at] = now[:going]
        if t:
            now[:going] = came_from[at, now[:going]]
    return labels


def train_languages(docs: DataFrame, train: Column, per_language: int = PER_LANGUAGE, grams_per_language: int = GRAMS_PER_LANGUAGE):
    """N-gram scores from about ``per_language`` rows of each language that ``train`` admits.

    Every language keeps its own ``grams_per_language`` commonest n-grams, however rare it is.
    """
    sample = class_sample(docs.filter(train).select("doc_id", "text", "lang"), "lang", per_language)

    def counter():
        def count(texts):
            grams, source = [], []
            for row, text in enumerate(texts):
                words = Counter((text or "").split())
                found = Counter()
                for word, n in words.items():
                    letters = letters_of(word)
                    if letters:
                        found["script " + script_of(letters[0])] += n
                        for gram in grams_of(letters):
                            found[gram] += n
                grams += found.items()
                source += [row] * len(found)
            return {"gram": [g for g, _ in grams], "n": [n for _, n in grams]}, source

        return count

    counted = map_texts(sample, counter, "gram string, n long", keep=("lang",)).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    rows = counted.withColumn("rank", rank).filter(F.col("rank") <= grams_per_language).drop("rank").toPandas()
    languages = sorted(rows["lang"].unique())
    index = {name: k for k, name in enumerate(languages)}
    counts: dict[str, np.ndarray] = {}
    for lang, gram, n in rows.itertuples(index=False):
        counts.setdefault(gram, np.zeros(len(languages)))[index[lang]] = n
    scripts = {g.removeprefix("script "): c for g, c in counts.items() if g.startswith("script ")}
    grams = {g: c for g, c in counts.items() if not g.startswith("script ")}
    total = sum(grams.values()) + 1.0 if grams else np.ones(len(languages))
    words = sum(scripts.values()) if scripts else total
    # A language is written in a script that holds at least a hundredth of its words.
    allowed = {name: c >= 0.01 * words for name, c in scripts.items()}
    unseen = np.log(0.5 / total)
    return languages, {g: np.log((c + 0.5) / total) for g, c in grams.items()}, unseen, {s: a for s, a in allowed.items() if a.any()}


def label_languages(docs: DataFrame, train: Column, penalty: float = SWITCH_PENALTY, keep=("doc_id",)) -> DataFrame:
    """Columns ``keep`` plus ``lang_pred``, ``score`` and ``spans`` of every whole text.

    ``spans`` lists runs of words (parted by white space) of one language: its name, the
    first word's position and the number of words. ``lang_pred`` is the language with most
    letters and ``score`` its share of them. A text that is null or has no letter is ``und``
    with score 0 and no spans, as is every text if no labelled row could be learned from.
    """
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(train_languages(docs, train))

    def labeller():
        languages, gram_scores, unseen, scripts = model.value
        words = WordScores(languages, gram_scores, unseen, scripts)

        def label(texts):
            out = {"lang_pred": [], "score": [], "spans": []}
            split = [(t or "").split() if languages else [] for t in texts]
            lengths = np.array([len(words_of_text) for words_of_text in split], np.int64)
            rows = np.array(words.rows_of(split), np.int64)
            letters = words.letters[rows]
            labels = viterbi(words.scores[rows], lengths, penalty)
            end = 0
            for length in lengths.tolist():
                start, end = end, end + length
                mine, weight = labels[start:end], letters[start:end]
                share = np.bincount(mine, weights=weight, minlength=max(1, len(languages)))
                total = float(share.sum())
                if not total:
                    out["lang_pred"].append("und")
                    out["score"].append(0.0)
                    out["spans"].append([])
                    continue
                best = int(share.argmax())
                cuts = [0, *(np.flatnonzero(np.diff(mine)) + 1).tolist(), length]
                out["lang_pred"].append(languages[best])
                out["score"].append(float(share[best]) / total)
                out["spans"].append([{"lang": languages[mine[a]], "first_word": a, "words": b - a} for a, b in zip(cuts, cuts[1:])])
            return out, None

        return label

    columns = "lang_pred string, score double, spans array<struct<lang: string, first_word: int, words: int>>"
    return map_texts(docs, labeller, columns, keep=keep)
