"""Toxicity from a learned lexicon, matched with spelling errors and read in context.

Words and word beginnings that mark labelled toxic texts form a trie. Levenshtein automata
are run against it as one lazily built deterministic automaton, so a misspelled term costs
no more than a lookup per letter. Each match is weighed by its context: whether it lies in
somebody else's words, that is between an opening and its closing quotation mark, and what
the words around it say. Their weights are learned from the labelled texts that use a term
without being toxic.
"""

from __future__ import annotations

import math
import re
import zlib
from bisect import bisect_right
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunevault.llm.batches import map_texts
from tunevault.llm.labelled import labelled_texts
from tunevault.session import few_enough, shared_dir

PER_CLASS = 6_000
# Where one label in ten is toxic, a neutral word has five toxic texts and no clean one once in 100,000.
MIN_TEXTS = 5
EXPLAINED_BY = 3
MIN_PRECISION = 0.95
STEM_LENGTHS = (4, 5, 6)
FUZZY_LENGTH = 5
MOST_TERMS = 5_000
CONTEXT_WORDS = 4
CACHE_ENTRIES = 100_000

# How far the words around a term can move its evidence, in log-odds, and how many texts of
# average toxicity stand beside those seen with a word.
CONTEXT_LIMIT = 4.0
CONTEXT_PRIOR = 10

# Opening quotation marks, each with the marks that close it.
QUOTATION = {'"': '"', "“": "”", "„": "“”", "”": "”", "«": "»", "»": "«", "‹": "›", "›": "‹", "‘": "’"}
ENDS = re.compile(r"^[\W_]+|[\W_]+$")
LETTERS = re.compile(r"[^\W\d_]+")


def forms(word: str) -> tuple[str, ...]:
    """The word in lower case without the marks around it, then the runs of letters in it.

    Digits and marks inside stay in the first form, where they may stand for a letter; the
    runs are the parts of compounds and of words with a number attached.
    """
    word = word.lower()
    if word.isalpha():
        return (word,)
    word = ENDS.sub("", word)
    return tuple(dict.fromkeys([word, *LETTERS.findall(word)])) if word else ()


class LexiconAutomaton:
    """All terms within one edit, as an automaton whose states are sets of (trie node, edits).

    ``terms`` maps a term to the edits it tolerates (0 or 1); a term ending in ``*`` matches
    the beginning of a word.
    """

    def __init__(self, terms: dict[str, int]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[tuple[str, int, bool] | None] = [None]
        for term, tolerated in sorted(terms.items()):
            node = 0
            for letter in term.removesuffix("*"):
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.ends.append(None)
                node = self.children[node][letter]
            self.ends[node] = (term, tolerated, term.endswith("*"))
        self._restart()

    def _restart(self) -> None:
        """Forget all states but the dead one, 0, and the start, 1."""
        self.numbers: dict[frozenset, int] = {}
        self.sets: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.matches: list[tuple] = []
        self.cached = 0
        for states in (frozenset(), self._close({(0, 0)})):
            self._number(states)

    def _number(self, states: frozenset) -> int:
        if states not in self.numbers:
            self.numbers[states] = len(self.sets)
            self.sets.append(states)
            self.moves.append({})
            self.matches.append(self._ended(states))
            self.cached += len(states)
        return self.numbers[states]

    def _close(self, states: set) -> frozenset:
        """Add the states reached by leaving out a letter of the term."""
        added = {(child, 1) for node, edits in states if not edits for child in self.children[node].values()}
        return frozenset(states | added)

    def _step(self, states: frozenset, letter: str) -> frozenset:
        after = set()
        for node, edits in states:
            following = self.children[node]
            if letter in following:
                after.add((following[letter], edits))
            if not edits:
                after.add((node, 1))  # a letter too many
                after.update((child, 1) for child in following.values())  # a wrong letter
        return self._close(after)

    def _ended(self, states: frozenset) -> tuple:
        """(best whole-word match, best match of a word's beginning), each (edits, term) or None."""
        found = [(e, *self.ends[n]) for n, e in states if self.ends[n] and e <= self.ends[n][1]]
        return tuple(min(((e, t) for e, t, _, stem in found if stem == wanted), default=None) for wanted in (False, True))

    def match(self, word: str) -> tuple[int, str, str] | None:
        """The nearest term as (edits, term, spelling); fewer edits first, then alphabetical order.

        The spelling is the word, or for the beginning of a word the part that matched and ``*``.
        """
        if self.cached > CACHE_ENTRIES:
            self._restart()
        state, best = 1, None
        for length, letter in enumerate(word, 1):
            after = self.moves[state].get(letter)
            if after is None:
                after = self.moves[state][letter] = self._number(self._step(self.sets[state], letter))
                self.cached += 1
            state = after
            if not state:
                return best
            stem = self.matches[state][1]
            if stem and (best is None or stem < best[:2]):
                best = (*stem, word[:length] + "*")
        whole = self.matches[state][0] if word else None
        return min(filter(None, (whole and (*whole, word), best)), default=None)


def quotations(words: list[str]) -> list[tuple[int, int]]:
    """First and last word of every quotation, in order.

    A mark opens one at the beginning of a word and closes it at the end of a word. A mark that
    opens again before it was closed starts anew, so a stray mark quotes nothing.
    """
    spans, mark, start = [], "", 0
    for position, word in enumerate(words):
        first = word.lstrip("([{")[:1]
        if first in QUOTATION and (not mark or first == mark):
            mark, start = first, position
        if mark and len(word) > 1 and word.rstrip(".,;:!?)]}")[-1:] in (*QUOTATION[mark],):
            spans.append((start, position))
            mark = ""
    return spans


class TermFinder:
    """Matches of a text's words, each with its kind: edits and whether it reads as a quotation.

    ``confused`` holds spellings near a term that are words of their own; they match nothing.
    """

    def __init__(self, terms: dict[str, int], confused: frozenset[str] = frozenset()):
        self.automaton, self.confused = LexiconAutomaton(terms), confused
        self.harmless: set[str] = set()  # words seen before that match nothing

    def _match(self, word: str) -> tuple[int, str, str] | None:
        match = min(filter(None, map(self.automaton.match, forms(word))), default=None)
        return None if match and match[0] and match[2] in self.confused else match

    def find(self, text: str) -> list[tuple[int, str, int, bool, str, frozenset[str]]]:
        """(word position, term, edits, quoted, spelling, words around it) of every match in a whole text."""
        words = text.split()
        if len(self.harmless) > CACHE_ENTRIES:
            self.harmless.clear()
        unsure = set(words) - self.harmless
        matches = {word: match for word in unsure if (match := self._match(word))}
        self.harmless.update(unsure - matches.keys())
        if not matches:
            return []
        hits = [(position, matches[word]) for position, word in enumerate(words) if word in matches]
        spans = quotations(words)
        return [(p, term, edits, in_spans(spans, p), spelling, around(words, p)) for p, (edits, term, spelling) in hits]


def in_spans(spans: list[tuple[int, int]], position: int) -> bool:
    at = bisect_right(spans, (position, math.inf)) - 1
    return at >= 0 and position <= spans[at][1]


def around(words: list[str], position: int) -> frozenset[str]:
    """The words within ``CONTEXT_WORDS`` of a position, without the word there."""
    near = words[max(0, position - CONTEXT_WORDS) : position] + words[position + 1 : position + 1 + CONTEXT_WORDS]
    return frozenset(form for word in near for form in forms(word)[:1])


def origin(text: str) -> int:
    """Smallest hash of three consecutive words: copies of a text, edited ones too, mostly share it."""
    words = text.lower().split()
    return min((zlib.crc32(" ".join(words[i : i + 3]).encode()) for i in range(max(1, len(words) - 2))))


def choose_terms(texts: list[tuple[int, list[str]]], depth: int = EXPLAINED_BY) -> list[str]:
    """Few terms that explain the toxic texts, each given as (origin, its telling terms).

    Takes the term found in texts of most origins, a whole word before a stem and a long stem
    before a short one. A text with ``depth`` chosen terms is explained and leaves, so words
    that chance put beside the real terms drop out; copies of a text have one vote.
    """
    left = [(source, set(terms), [0]) for source, terms in texts]
    chosen: list[str] = []
    while True:
        votes: dict[str, set[int]] = {}
        for source, terms, _ in left:
            for term in terms:
                votes.setdefault(term, set()).add(source)
        best = min(votes, key=lambda t: (-len(votes[t]), t.endswith("*"), -len(t), t), default=None)
        if best is None or len(votes[best]) < MIN_TEXTS:
            return chosen
        chosen.append(best)
        for _, terms, explained in left:
            if best in terms:
                explained[0] += 1
                # The stems of a chosen word and the words of a chosen stem say nothing new.
                terms.difference_update([t for t in terms if t.startswith(best.rstrip("*")) or best.startswith(t.rstrip("*"))])
        left = [text for text in left if text[2][0] < depth]


def train_lexicon(docs: DataFrame, labels: DataFrame, train: Column, per_class: int = PER_CLASS):
    """Terms with their tolerated edits, toxic shares by kind of match, confused spellings, and context weights.

    Terms and shares are learned from about ``per_class`` labelled rows of each class, weighted
    back to the classes' shares of all labels. Possible terms, and the spellings one edit from a
    term, are then looked up in all labelled rows. Spellings that clean texts use too, such as
    "closer" beside "loser", are words of their own; the term keeps its other misspellings.
    """
    sample = labelled_texts(docs, labels.filter(F.col("toxic").isin(0, 1)), "toxic", per_class, train).checkpoint()

    def vocabulary():
        def words(texts):
            out, source = [], []
            for row, text in enumerate(texts):
                found = {w for word in set(text.split()) for w in forms(word) if len(w) > 2}
                found |= {w[:n] + "*" for w in found for n in STEM_LENGTHS if len(w) > n}
                out += found
                source += [row] * len(found)
            return {"term": out}, source

        return words

    counted = map_texts(sample, vocabulary, "term string", keep=("label", "weight")).groupBy("term").agg(
        F.sum("label").alias("bad"), F.sum(F.col("label") * F.col("weight")).alias("all_bad"), F.sum("weight").alias("n")
    )
    likely = counted.filter((F.col("bad") >= MIN_TEXTS) & (F.col("all_bad") >= MIN_PRECISION * F.col("n")))
    telling = {r["term"] for r in likely.orderBy(F.desc("bad"), "term").limit(MOST_TERMS).collect()}

    known = labels.filter(train & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    few = few_enough(known, row_bytes=96)

    def imprecise(make, column: str) -> frozenset[str]:
        """Values that ``make`` finds in texts of which too few are toxic, over all labelled rows."""
        if few:  # only labelled texts are read
            labelled = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
            found = map_texts(labelled, make, f"{column} string", keep=("toxic",))
        else:  # what was found is far smaller to join than the texts
            found = map_texts(docs, make, f"{column} string").join(known, "doc_id")
        counts = found.groupBy(column).agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("n"))
        return frozenset(r[column] for r in counts.filter(F.col("bad") < MIN_PRECISION * F.col("n")).collect())

    def spotter():
        harmless: set[str] = set()
        beginnings = {term[:3] for term in telling}

        def spot(text):
            if len(harmless) > CACHE_ENTRIES:
                harmless.clear()
            found = set()
            for word in set(text.split()) - harmless:
                whole = [w for w in forms(word) if w[:3] in beginnings]
                stems = [w[:n] + "*" for w in whole for n in STEM_LENGTHS if len(w) > n]
                terms = [t for t in (*whole, *stems) if t in telling]
                if terms:
                    found.update(terms)
                else:
                    harmless.add(word)
            return found

        return spot

    def present():
        spot = spotter()

        def find(texts):
            found = [(row, term) for row, t in enumerate(texts) for term in spot(t or "")]
            return {"term": [term for _, term in found]}, [row for row, _ in found]

        return find

    # A sample too small to hold a term's clean texts cannot tell it from a rare word.
    telling -= imprecise(present, "term")

    def told():
        spot = spotter()
        return lambda texts: ({"terms": [sorted(spot(t)) for t in texts], "origin": list(map(origin, texts))}, None)

    toxic = map_texts(sample.filter("label = 1"), told, "origin long, terms array<string>", keep=()).collect()
    chosen = choose_terms([(r["origin"], r["terms"]) for r in toxic])
    terms = {t: int(len(t.rstrip("*")) >= FUZZY_LENGTH) for t in chosen}

    def misspellings():
        finder = TermFinder(terms)

        def find(texts):
            found = [(row, spelling) for row, t in enumerate(texts) for spelling in {h[4] for h in finder.find(t or "") if h[2]}]
            return {"spelling": [spelling for _, spelling in found]}, [row for row, _ in found]

        return find

    confused = imprecise(misspellings, "spelling")

    def evidence():
        finder = TermFinder(terms, confused)

        def find(texts):
            found = []
            for row, text in enumerate(texts):
                hits = finder.find(text)
                found.append((row, True, strongest_kind(hits)))
                found += [(row, False, word) for word in frozenset().union(*(h[5] for h in hits if not h[3]))]
            return {"is_kind": [k for _, k, _ in found], "value": [v for _, _, v in found]}, [row for row, _, _ in found]

        return find

    seen = map_texts(sample, evidence, "is_kind boolean, value string", keep=("label", "weight")).groupBy("is_kind", "value").agg(
        F.sum(F.col("label") * F.col("weight")).alias("bad"), F.sum("weight").alias("n"), F.sum(1 - F.col("label")).alias("clean")
    )
    # A word speaks for a harmless use only if several clean texts have it beside a term.
    seen = seen.filter(F.col("is_kind") | (F.col("clean") >= MIN_TEXTS)).collect()
    # Beliefs before any text was seen, worth two texts each.
    beliefs = {"plain": 0.95, "misspelled": 0.85, "quoted": 0.3, "none": 0.02}
    counts = {r["value"]: (r["bad"], r["n"]) for r in seen if r["is_kind"]}
    shares = {k: (counts.get(k, (0, 0))[0] + 2 * p) / (counts.get(k, (0, 0))[1] + 2) for k, p in beliefs.items()}
    usual = shares["plain"]
    context = {
        r["value"]: log_odds((r["bad"] + CONTEXT_PRIOR * usual) / (r["n"] + CONTEXT_PRIOR)) - log_odds(usual)
        for r in seen if not r["is_kind"]
    }
    return terms, shares, confused, context


def log_odds(share: float) -> float:
    return math.log(share / (1 - share))


def toxic_share(hits: list, shares: dict[str, float], context: dict[str, float]) -> float:
    """How likely a text with these matches is toxic, by its most telling match.

    A match starts from the share of toxic texts of its kind; the words around it then raise or lower that.
    """
    if not hits:
        return shares["none"]

    def weigh(hit):
        moved = sum(context.get(word, 0.0) for word in hit[5])
        return log_odds(shares[strongest_kind([hit])]) + max(-CONTEXT_LIMIT, min(CONTEXT_LIMIT, moved))

    return 1 / (1 + math.exp(-max(map(weigh, hits))))


def strongest_kind(hits: list) -> str:
    if not hits:
        return "none"
    plain = [h for h in hits if not h[3]]
    return "quoted" if not plain else "plain" if any(h[2] == 0 for h in plain) else "misspelled"


def score_toxicity(docs: DataFrame, labels: DataFrame, train: Column, threshold: float = 0.7, keep=("doc_id",)) -> DataFrame:
    """Columns ``keep`` plus ``score`` (0 to 1), ``predicted`` (1 from ``threshold`` on) and ``matches``.

    ``matches`` counts the matched terms of the whole text. Only labelled rows that ``train``
    admits are learned from. Null and empty texts score as texts without a match.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    model = spark.sparkContext.broadcast(train_lexicon(docs, labels, train))

    def scorer():
        terms, shares, confused, context = model.value
        finder = TermFinder(terms, confused)

        def score(texts):
            found = [finder.find(t or "") for t in texts]
            scores = [toxic_share(hits, shares, context) for hits in found]
            matches = [[{"term": t, "n": n} for t, n in sorted(Counter(h[1] for h in hits).items())] for hits in found]
            return {"score": scores, "predicted": [int(s >= threshold) for s in scores], "matches": matches}, None

        return score

    return map_texts(docs, scorer, "score double, predicted int, matches array<struct<term: string, n: int>>", keep=keep)
