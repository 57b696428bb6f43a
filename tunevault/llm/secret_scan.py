"""Find credentials by rule and by the format their kind usually has.

Three rules find assigned values, access keys and long hexadecimal runs. The values they
find are labelled credentials: a prefix tree of their character classes is generalised by
merging states whose continuations are statistically compatible, which gives one
probabilistic automaton per kind. Prefixes, moves and thresholds are counted by Spark over the
strings of all texts; only the counts come to the driver. Every other candidate string is scored by how much
likelier an automaton makes it than an automaton of ordinary strings does; how much is
enough is set for each kind on credentials and ordinary strings kept out of the training.
"""

from __future__ import annotations

import bisect
import math
import re
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunevault.llm.batches import map_texts
from tunevault.session import shared_dir

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
KEYWORDS = ("password", "passwd", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
# Strings without a rule of their own: long runs that hold a digit and a letter.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
LONG_WORD = re.compile(r"(?<!\S)\S{12,}")

MERGE_CONFIDENCE = 0.05
MIN_VISITS = 8
# Asked of a kind whose held-out strings are too few to set its own threshold.
MIN_BITS_PER_CHARACTER = 3.0
HELD_OUT = 4  # one string in so many
FALSE_ALARM_COST = 10  # an ordinary string redacted, against a credential missed
# States of an automaton are told apart by what the first characters of the strings were, if at
# least one string in ``FINEST_STATE`` began so. Moves are counted along whole strings.
DEEPEST_STATE = 64
FINEST_STATE = 400
GAIN_STEP = 0.01  # bits a character, for the counts that thresholds are set from
SENT_STRINGS = 100_000


def character_class(c: str) -> str:
    """Digits, hexadecimal and other letters by case, all beyond ASCII, and each mark for itself."""
    if "0" <= c <= "9":
        return "9"
    if "a" <= c <= "f":
        return "a"
    if "g" <= c <= "z":
        return "g"
    if "A" <= c <= "F":
        return "A"
    if "G" <= c <= "Z":
        return "G"
    return c if c < "\x80" else "é"


# Characters a class stands for, so that likelihoods compare strings and not classes.
CLASS_SIZES = {"9": 10, "a": 6, "g": 20, "A": 6, "G": 20, "é": 1_000_000}
ASCII = "".join(map(chr, range(1, 128)))


class FormatAutomaton:
    """A probabilistic automaton: per state, counts of moves by character class and of ends.

    ``least`` is the gain over ordinary strings, in bits a character, that a credential must have.
    """

    def __init__(self, moves: list[dict[str, tuple[int, int]]], ends: list[int]):
        """``moves[state][class]`` is (next state, count); state 0 is the start."""
        self.least = 0.0
        self.rows = []
        for state, ended in zip(moves, ends):
            total = ended + sum(n for _, n in state.values()) + 1.0
            self.rows.append(
                ({c: (to, math.log2(n / total / CLASS_SIZES.get(c, 1))) for c, (to, n) in state.items()}, math.log2((ended + 0.01) / total))
            )

    def bits(self, value: str, unseen: float = -12.0) -> float:
        """Log2 likelihood of ``value``; a character no state foresaw costs ``unseen`` and stays put."""
        state, total = 0, 0.0
        for c in value:
            move = self.rows[state][0].get(character_class(c))
            if move is None:
                total += unseen
            else:
                state, total = move[0], total + move[1]
        return total + max(self.rows[state][1], unseen)


# What followed a prefix or a state, by character class; "" is the end of the string.
Following = dict[str, int]


def merge_states(prefixes: dict[str, Following], confidence: float = MERGE_CONFIDENCE) -> list[dict[str, int]]:
    """Merge compatible states of a prefix tree, nearest to the start first: per state, the next state by class.

    Two states are compatible if, for each class and for ending, their relative counts differ
    by less than the Hoeffding bound, and so do those of the states they lead to. A prefix that
    is not given has no statistics of its own and is the start again.
    """
    order = sorted(prefixes, key=lambda p: (len(p), p))
    number = {prefix: k for k, prefix in enumerate(order)}
    counts = [Counter(prefixes[p]) for p in order]
    visits = [sum(c.values()) for c in counts]
    moves = [{c: number.get(p + c, 0) for c in prefixes[p] if c} for p in order]
    width = math.sqrt(0.5 * math.log(2 / confidence))

    def compatible(a: int, b: int) -> bool:
        pending = [(a, b)]
        while pending:
            a, b = pending.pop()
            na, nb = visits[a], visits[b]
            bound = width * (1 / math.sqrt(na) + 1 / math.sqrt(nb))
            if any(abs(counts[a][c] / na - counts[b][c] / nb) > bound for c in counts[a].keys() | counts[b].keys()):
                return False
            # Below b all is still a tree, so this ends.
            pending += [(moves[a][c], to) for c, to in moves[b].items() if to and moves[a].get(c) and moves[a][c] != to]
        return True

    def fold(into: int, tree: int) -> None:
        """Add the counts of the tree below ``tree`` to the automaton from ``into`` on."""
        pending = [(into, tree)]
        while pending:
            into, tree = pending.pop()
            counts[into].update(counts[tree])
            visits[into] += visits[tree]
            for c, child in moves[tree].items():
                if c not in moves[into]:
                    moves[into][c] = child
                elif child:
                    pending.append((moves[into][c], child))

    settled = {0: None} if order else {}
    waiting = list(settled)
    while waiting:
        state = min(waiting)
        child = next((moves[state][c] for c in sorted(moves[state]) if moves[state][c] not in settled), None)
        if child is None:
            waiting.remove(state)
            continue
        c = next(c for c in moves[state] if moves[state][c] == child)
        partner = next((s for s in settled if compatible(s, child)), None)
        if partner is None:
            settled[child] = None
            waiting.append(child)
        else:
            moves[state][c] = partner
            fold(partner, child)
            # Folding may have given settled states a child that is still part of a tree.
            waiting = [s for s in settled if any(to not in settled for to in moves[s].values())]
    index = {state: k for k, state in enumerate(settled)}
    return [{c: index[to] for c, to in moves[s].items()} for s in settled]


def count_moves(states: list[dict[str, int]], strings: Iterable[tuple[str, int]]) -> Counter:
    """How often (state, class) occurs along whole strings, given as (classes, count); class "" is the end.

    A class that a state does not know leads to the start.
    """
    seen = Counter()
    for classes, n in strings:
        state = 0
        for c in classes:
            seen[state, c] += n
            state = states[state].get(c, 0)
        seen[state, ""] += n
    return seen


def with_counts(states: list[dict[str, int]], seen: dict[tuple[int, str], int]) -> FormatAutomaton:
    moves: list[dict[str, tuple[int, int]]] = [{} for _ in states]
    for (state, c), n in seen.items():
        if c:
            moves[state][c] = (states[state].get(c, 0), n)
    return FormatAutomaton(moves, [seen.get((state, ""), 0) for state in range(len(states))])


def least_visits(strings: int) -> int:
    """How many of so many strings must begin alike for a state of their own."""
    return max(MIN_VISITS, strings // FINEST_STATE)


def infer_automaton(values: list[str]) -> FormatAutomaton:
    """The automaton of a list of strings."""
    strings = Counter("".join(map(character_class, value)) for value in values)
    prefixes: dict[str, Counter] = {}
    for classes, n in strings.items():
        for k in range(min(len(classes), DEEPEST_STATE) + 1):
            prefixes.setdefault(classes[:k], Counter())[classes[k : k + 1]] += n
    states = merge_states({p: f for p, f in prefixes.items() if not p or sum(f.values()) >= least_visits(len(values))})
    return with_counts(states, count_moves(states, strings.items()))


def rule_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind number, end, value) of what the three rules find, in order of start, then kind."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in KEYWORDS):
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(found)


def merged(spans: list) -> list[tuple[int, int]]:
    """(start, end) of the runs of overlapping spans, which are sorted by start."""
    runs = []
    for start, _, end, _ in spans:
        if runs and start < runs[-1][1]:
            runs[-1] = (runs[-1][0], max(runs[-1][1], end))
        else:
            runs.append((start, end))
    return runs


def overlaps(runs: list[tuple[int, int]], start: int, end: int) -> bool:
    """Whether one of the sorted, separate ``runs`` shares a character with ``start`` to ``end``."""
    at = bisect.bisect_left(runs, (end,)) - 1
    return at >= 0 and runs[at][1] > start


def candidates(text: str, spans: list) -> list[tuple[int, int, str]]:
    """(start, end, value) of long mixed strings that overlap no span."""
    found, runs = [], merged(spans)
    for m in CANDIDATE.finditer(text):
        value = m[0]
        if value.isalpha() or value.isdigit() or not any("0" <= c <= "9" for c in value):
            continue
        if not overlaps(runs, m.start(), m.end()):
            found.append((m.start(), m.end(), value))
    return found


def gain(automaton: FormatAutomaton, ordinary: FormatAutomaton, value: str) -> float:
    """How many bits a character likelier than ordinary ``automaton`` makes ``value``."""
    return (automaton.bits(value) - ordinary.bits(value)) / len(value)


def set_threshold(credentials: dict[float, int], ordinary: dict[float, int]) -> float:
    """The gain that best parts held-out credentials from ordinary strings, given how many of both have which gain."""
    if min(sum(credentials.values()), sum(ordinary.values())) < MIN_VISITS:
        return MIN_BITS_PER_CHARACTER
    gains = np.array(sorted({*credentials, *ordinary}))
    own, others = (np.array([some.get(g, 0) for g in gains]) for some in (credentials, ordinary))
    # Cut k has the first k gains below it.
    cuts = np.array([gains[0], *(gains[:-1] + gains[1:]) / 2, gains[-1] + GAIN_STEP])
    missed = np.array([0, *np.cumsum(own)]) / own.sum()
    alarms = 1 - np.array([0, *np.cumsum(others)]) / others.sum()
    # Nothing that is likelier to be ordinary counts as a credential.
    return max(0.0, float(cuts[np.argmin(missed + FALSE_ALARM_COST * alarms)]))


def training_strings(docs: DataFrame) -> DataFrame:
    """``kind, held_out, classes, n``: how many distinct strings of all texts have which character classes.

    Kinds are those of the rules; ``ordinary``, long words, numbers and addresses that no rule
    matches; and ``candidate``, the long mixed strings among these.
    """

    def strings():
        sent: set[tuple[str, str]] = set()

        def find(texts):
            if len(sent) > SENT_STRINGS:
                sent.clear()
            new = set()
            for text in filter(None, texts):
                spans = rule_spans(text)
                runs = merged(spans)
                new.update((KINDS[kind], value) for _, kind, _, value in spans)
                new.update(("candidate", value) for _, _, value in candidates(text, spans))
                new.update(("ordinary", m[0]) for m in LONG_WORD.finditer(text) if not runs or not overlaps(runs, m.start(), m.end()))
            new -= sent
            sent.update(new)
            return {"kind": [kind for kind, _ in new], "value": [value for _, value in new]}, [0] * len(new)

        return find

    found = map_texts(docs, strings, "kind string, value string", keep=()).distinct()
    classes = F.translate(F.regexp_replace("value", r"[^\x00-\x7F]", "é"), ASCII, "".join(map(character_class, ASCII)))
    held_out = F.crc32(F.col("value").cast("binary")) % HELD_OUT == 0
    return found.groupBy("kind", held_out.alias("held_out"), classes.alias("classes")).agg(F.count(F.lit(1)).alias("n"))


def train_formats(docs: DataFrame) -> dict[str, FormatAutomaton]:
    """Automata per kind, and one of ordinary strings, from all distinct strings of all texts.

    A kind with fewer than 8 credentials has no automaton. Its threshold is set with a second
    automaton, named with a ``?``, that has not seen the held-out credentials.
    """
    strings = training_strings(docs).checkpoint()
    both = F.when(F.col("held_out"), F.array("kind")).otherwise(F.array("kind", F.concat("kind", F.lit("?"))))
    ordinary = F.when(~F.col("held_out"), F.array("kind"))
    models = F.when(F.col("kind").isin(*KINDS), both).when(F.col("kind") == "ordinary", ordinary)
    taught = strings.select(F.explode(models).alias("model"), "classes", "n")
    totals = {r["model"]: r["n"] for r in taught.groupBy("model").agg(F.sum("n").alias("n")).collect()}
    totals = {model: n for model, n in totals.items() if n >= MIN_VISITS}
    if "ordinary" not in totals or len(totals) == 1:
        return {}
    taught = taught.filter(F.col("model").isin(*totals))

    at = F.explode(F.sequence(F.lit(0), F.least(F.length("classes"), F.lit(DEEPEST_STATE))))
    placed = taught.select("model", "classes", "n", at.alias("at"))
    prefix, following = F.expr("left(classes, at)"), F.expr("substring(classes, at + 1, 1)")
    followed = placed.groupBy("model", prefix.alias("prefix"), following.alias("next")).agg(F.sum("n").alias("n"))
    least = F.create_map(*[F.lit(x) for model, n in totals.items() for x in (model, least_visits(n))])
    tree = followed.groupBy("model", "prefix").agg(F.sum("n").alias("visits"), F.collect_list(F.struct("next", "n")).alias("following"))
    prefixes: dict[str, dict[str, Following]] = {model: {} for model in totals}
    for r in tree.filter(F.col("visits") >= least[F.col("model")]).drop("visits").collect():
        prefixes[r["model"]][r["prefix"]] = {f["next"]: f["n"] for f in r["following"]}
    states = {model: merge_states(own) for model, own in prefixes.items()}

    def moves(batches):
        for batch in batches:
            rows: dict[str, list] = {}
            for model, classes, n in zip(*(column.to_pylist() for column in batch.columns)):
                rows.setdefault(model, []).append((classes, n))
            seen = [(model, *key, n) for model, own in rows.items() for key, n in count_moves(states[model], own).items()]
            if seen:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*seen)], ["model", "state", "next", "n"])

    walked = taught.mapInArrow(moves, "model string, state long, next string, n long")
    seen: dict[str, dict[tuple[int, str], int]] = {model: {} for model in totals}
    for r in walked.groupBy("model", "state", "next").agg(F.sum("n").alias("n")).collect():
        seen[r["model"]][r["state"], r["next"]] = r["n"]
    automata = {model: with_counts(states[model], own) for model, own in seen.items()}

    def gains(batches):
        trials = {kind: automata[f"{kind}?"] for kind in KINDS if f"{kind}?" in automata}
        for batch in batches:
            found = Counter()
            for kind, classes, n in zip(*(column.to_pylist() for column in batch.columns)):
                if kind in KINDS and not candidates(classes, []):
                    continue
                for trial in trials.keys() & {kind} if kind in KINDS else trials:
                    found[trial, kind, round(gain(trials[trial], automata["ordinary"], classes) / GAIN_STEP)] += n
            if found:
                columns = zip(*((*key, n) for key, n in found.items()))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["trial", "kind", "steps", "n"])

    weighed = strings.filter("held_out").select("kind", "classes", "n").mapInArrow(gains, "trial string, kind string, steps long, n long")
    tried: dict[tuple[str, str], dict[float, int]] = {}
    for r in weighed.groupBy("trial", "kind", "steps").agg(F.sum("n").alias("n")).collect():
        tried.setdefault((r["trial"], r["kind"]), {})[r["steps"] * GAIN_STEP] = r["n"]
    for kind in automata.keys() & set(KINDS):
        own, mixed, words = (tried.get((kind, some), {}) for some in (kind, "candidate", "ordinary"))
        # Texts without any long mixed string are judged by their other long words.
        automata[kind].least = set_threshold(own, mixed if sum(mixed.values()) >= MIN_VISITS else words)
    return {model: automaton for model, automaton in automata.items() if not model.endswith("?")}


def best_format(automata: dict[str, FormatAutomaton], value: str, margin: float = 0.0) -> str | None:
    """The kind whose automaton makes ``value`` likelier than ordinary by its threshold and ``margin``."""
    if "ordinary" not in automata:
        return None
    gains = {kind: gain(a, automata["ordinary"], value) - a.least for kind, a in automata.items() if kind != "ordinary"}
    kind = max(sorted(gains), key=gains.get, default=None)
    return kind if kind is not None and gains[kind] >= margin else None


SPAN = "array<struct<kind: string, start: int, stop: int, rule: boolean>>"


def spans_of(text: str, formats: dict[str, FormatAutomaton]) -> list[dict]:
    """Every credential of a text, in order of start; those of the rules before others."""
    spans = rule_spans(text)
    found = [(start, kind, {"kind": KINDS[kind], "start": start, "stop": stop, "rule": True}) for start, kind, stop, _ in spans]
    for start, stop, value in candidates(text, spans):
        kind = best_format(formats, value)
        if kind:
            found.append((start, 9, {"kind": f"{kind}_like", "start": start, "stop": stop, "rule": False}))
    return [span for _, _, span in sorted(found, key=lambda f: f[:2])]


def find_secrets(docs: DataFrame, keep=("doc_id",)) -> DataFrame:
    """Columns ``keep`` plus ``secrets``: every credential of a whole text, in order of start.

    A secret has its ``kind``, the code points ``start`` to ``stop`` (exclusive), and whether a
    ``rule`` found it; the others (kinds ``assign_like``, ``access_like``, ``hex_like``) have the
    format of that kind and overlap no rule's span. A null or empty text has none.
    """
    shared_dir(docs.sparkSession)
    automata = docs.sparkSession.sparkContext.broadcast(train_formats(docs))

    def scanner():
        formats = automata.value
        return lambda texts: ({"secrets": [spans_of(t or "", formats) for t in texts]}, None)

    return map_texts(docs, scanner, f"secrets {SPAN}", keep=keep)


def redact(text: str, spans: list[tuple[int, int]], mark: str = "[secret]") -> str:
    """``text`` with every run of overlapping spans replaced by ``mark``."""
    parts, at = [], 0
    for start, stop in sorted(spans):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, stop)
    return "".join([*parts, text[at:]])


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with the same columns, every secret in ``text`` replaced and ``n_chars``, if there, updated."""
    shared_dir(docs.sparkSession)
    automata = docs.sparkSession.sparkContext.broadcast(train_formats(docs))

    def redactor():
        formats = automata.value

        def clean(texts):
            found = [[(x["start"], x["stop"]) for x in spans_of(t or "", formats)] for t in texts]
            return {"redacted": [redact(t, spans, mark) if spans else None for t, spans in zip(texts, found)]}, None

        return clean

    # Columns travel under other names, so that none can clash with the scan's own.
    held = docs.toDF(*[f"__{c}" for c in docs.columns])
    found = map_texts(held, redactor, "redacted string", keep=held.columns, text="__text")
    fields = {c: F.col(f"__{c}") for c in docs.columns}
    fields["text"] = F.coalesce("redacted", "__text")
    if "n_chars" in docs.columns:
        length = F.length("redacted").cast(docs.schema["n_chars"].dataType)
        fields["n_chars"] = F.when(F.col("redacted").isNotNull(), length).otherwise(fields["n_chars"])
    return found.select(*[value.alias(c) for c, value in fields.items()])
