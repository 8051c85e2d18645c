"""Score texts for toxicity with a weighted lexicon matched by one Aho-Corasick automaton.

Texts are folded first: lower case, look-alike letters and digits that stand for letters become
one letter, everything that is no letter becomes a space. Lexicon entries are beginnings of words,
so inflected forms match. A hit inside an exception phrase does not count. The weights of all hits
are summed, divided by the logarithm of the text's length, and turned into a probability.

The lexicon, its weights, the exceptions and the probability are learned from a bounded sample of
labelled texts. All counting runs in Spark tasks; only entries that occur often enough in toxic
texts reach the driver.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.llm.texts import map_texts
from starforge.session import materialise

CUTOFF = 0.3
#: Labelled texts of either class that the lexicon is learned from.
SAMPLE_PER_CLASS = 10_000

#: Characters that stand for a Latin letter: Cyrillic and Greek look-alikes, digits and signs.
LOOK_ALIKES = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "ӏ": "l", "м": "m",
    "п": "n", "о": "o", "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x", "ԝ": "w",
    "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "0": "o", "1": "l", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "|": "l",
}
#: i and l share their substitutes, so both fold to l.
_FOLD = str.maketrans(LOOK_ALIKES | {"і": "l", "ι": "l", "i": "l"})
_OTHER = re.compile(r"[\W\d_]+")
_SHORTEST, _LONGEST = 4, 12
_SEEN_OFTEN = 3
_LEAST_ODDS = log(20)
#: How unlikely it may be that an entry's surroundings are all toxic by chance.
_CHANCE = 1e-6


def fold(text: str) -> str:
    """Letters only, in lower case and with look-alikes resolved, with one space around each word."""
    return f" {_OTHER.sub(' ', text.lower().translate(_FOLD)).strip()} "


@dataclass(frozen=True)
class Lexicon:
    """Beginnings of words with their weights, exception phrases, and the logistic curve."""

    weights: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    slope: float = 1.0
    intercept: float = -1.5

    def automaton(self):
        """Patterns start with the space before a word; None for an empty lexicon."""
        import ahocorasick

        built = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            built.add_word(f" {entry}", (len(entry), weight))
        for phrase in self.exceptions:
            built.add_word(f" {phrase} ", (len(phrase) + 1, None))
        built.make_automaton()
        return built if self.weights else None

    def density(self, folded: str, automaton) -> float:
        """Summed weights of the longest hit at each word, per logarithm of the length in words."""
        if automaton is None or len(folded) < 3:
            return 0.0
        hits: dict[int, float] = {}
        excused: list[tuple[int, int]] = []
        for end, (size, weight) in automaton.iter(folded):
            if weight is None:
                excused.append((end - size, end))
            else:
                hits[end - size] = weight  # a longer entry of the same word comes later
        excused.sort()
        starts, ends = [a for a, _ in excused], list(accumulate((b for _, b in excused), max))
        # A hit counts unless the exceptions that start before it reach beyond it.
        total = sum(w for at, w in hits.items() if not (k := bisect_right(starts, at)) or ends[k - 1] <= at)
        return total / log(3 + folded.count(" ")) if total else 0.0

    def probability(self, density: float) -> float:
        return 1 / (1 + exp(-max(-500.0, min(500.0, self.slope * density + self.intercept))))


def score_texts(docs: DataFrame, lexicon: Lexicon, keep: Sequence[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns of every row of ``docs`` and its toxicity ``score`` from 0 to 1.

    Null and empty texts get the score of a text without hits. Repeated rows get equal scores.
    """

    def make():
        automaton = lexicon.automaton()

        def score(texts: pa.Array) -> list[pa.Array]:
            folded = (fold(t or "") for t in texts.cast(pa.large_string()).to_pylist())
            return [pa.array([lexicon.probability(lexicon.density(t, automaton)) for t in folded], pa.float64())]

        return score

    return map_texts(docs, text, keep, [T.StructField("score", T.DoubleType())], make)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    per_class: int = SAMPLE_PER_CLASS,
    exceptions: Iterable[str] = (),
) -> Lexicon:
    """Learn a lexicon from the texts that ``labels`` marks 1 (toxic) or 0.

    At most ``per_class`` labels of either class are used, chosen by a hash of the id. An entry has
    to occur in toxic texts in several different surroundings, so wording that copies of one text
    share does not count. Words that begin like an entry but occur in clean texts only become
    exceptions; ``exceptions`` adds phrases to them. Labels that are null or contradict each other
    for one id are left out. Without toxic labels the lexicon is empty.
    """
    marks = labels.where(F.col(f"`{label}`").isin(0, 1)).groupBy(F.col(f"`{doc_id}`").alias("marked"))
    marks = marks.agg(F.min(f"`{label}`").alias("y"), F.max(f"`{label}`").alias("z")).where("y = z").drop("z")
    chosen = [marks.where(F.col("y") == y).orderBy(F.xxhash64("marked"), "marked").limit(per_class) for y in (0, 1)]
    chosen = materialise(chosen[0].unionByName(chosen[1]), "labels")
    # What one sampled label stands for: the sample may hold another share of toxic texts than the table.
    weight = {r.y: r["count"] / min(r["count"], per_class) for r in marks.groupBy("y").count().collect()}
    # At most 2 * per_class ids: small enough to send to every executor.
    sample = docs.select(F.col(f"`{doc_id}`").alias("marked"), F.col(f"`{text}`").alias("text")).join(
        F.broadcast(chosen), "marked"
    )
    sample = materialise(sample.select("y", "text").where("text is not null"), "labelled")
    n = {y: k for y, k in sample.groupBy("y").count().collect()}

    candidates = _count(sample.where("y = 1"), None)
    candidates = {r.entry: r.n for r in candidates.where(F.col("n") >= _SEEN_OFTEN).collect()}
    clean = {r.entry: r.n for r in _count(sample.where("y = 0"), frozenset(candidates)).collect()}
    odds = {
        e: log((k + 0.5) / (n.get(1, 0) + 1)) - log((clean.get(e, 0) + 0.5) / (n.get(0, 0) + 1))
        for e, k in candidates.items()
    }
    odds = {e: w for e, w in odds.items() if w >= _LEAST_ODDS}
    settings = {r.entry: r.n for r in _settings(sample.where("y = 1"), frozenset(odds)).collect()}
    all_texts = {y: k * weight[y] for y, k in n.items()}
    enough = log(_CHANCE) / log((all_texts.get(1, 0) + 1) / (sum(all_texts.values()) + 2))
    # Of the beginnings of one word, the longest that is about as frequent as the shortest.
    entries: dict[str, float] = {}
    covered: dict[str, int] = {}
    for entry in sorted(odds, key=lambda e: (-len(e), e)):
        often = settings.get(entry, 0)
        if often >= enough and often > 1.25 * covered.get(entry, 0):
            entries[entry] = odds[entry]
        for k in range(_SHORTEST, len(entry)):
            covered[entry[:k]] = max(covered.get(entry[:k], 0), often)
    lexicon = Lexicon(entries, frozenset(fold(e).strip() for e in exceptions))
    return _calibrated(_with_exceptions(lexicon, sample), sample, weight)


def _words(text: str) -> list[str]:
    return fold(text).split()


def _beginnings(word: str) -> list[str]:
    return [word[:k] for k in range(_SHORTEST, min(len(word), _LONGEST) + 1)]


def _counted(sample: DataFrame, count) -> DataFrame:
    """Sum (entry, n) over all tasks, where ``count`` turns one text into entries to count once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                total.update(count(text))
        yield pa.RecordBatch.from_arrays(
            [pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], names=["entry", "n"]
        )

    return sample.select("text").mapInArrow(run, "entry string, n long").groupBy("entry").agg(F.sum("n").alias("n"))


def _count(sample: DataFrame, wanted: frozenset | None) -> DataFrame:
    """In how many texts each beginning of a word occurs."""

    def count(text: str) -> set[str]:
        found = {b for word in set(_words(text)) for b in _beginnings(word)}
        return found if wanted is None else found & wanted

    return _counted(sample, count)


def _settings(sample: DataFrame, wanted: frozenset) -> DataFrame:
    """How many different pairs of neighbouring words each wanted beginning occurs between."""

    def count(text: str) -> set[str]:
        words = ["", *_words(text), ""]
        return {
            f"{b}\t{words[k - 1]}\t{words[k + 1]}"
            for k in range(1, len(words) - 1) for b in _beginnings(words[k]) if b in wanted
        }

    entry = F.split("entry", "\t")[0]
    return _counted(sample, count).select(entry.alias("entry")).groupBy("entry").agg(F.count(F.lit(1)).alias("n"))


def _with_exceptions(lexicon: Lexicon, sample: DataFrame) -> Lexicon:
    """Add whole words that begin like an entry and occur in several clean texts but no toxic one."""
    entries = frozenset(lexicon.weights)

    def count(text: str) -> set[str]:
        return {w for w in set(_words(text)) if any(b in entries for b in _beginnings(w))}

    clean = _counted(sample.where("y = 0"), count).where("n > 1")
    harmless = clean.join(_counted(sample.where("y = 1"), count).select("entry"), "entry", "left_anti")
    return replace(lexicon, exceptions=lexicon.exceptions | {r.entry for r in harmless.collect()})


def _calibrated(lexicon: Lexicon, sample: DataFrame, weight: dict[int, float]) -> Lexicon:
    """Fit the logistic curve to the sample's densities, with a small penalty on the slope.

    Each text counts by the ``weight`` of its class, so the scores fit the whole table.
    """

    def densities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            x = [round(lexicon.density(fold(t), automaton), 1) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int32()), pa.array(x, pa.float64())], names=["y", "x"])

    points = sample.select("y", "text").mapInArrow(densities, "y int, x double").groupBy("x", "y").count().collect()
    points = [(p["x"], p["y"], p["count"] * weight[p["y"]]) for p in points]
    a, b, total = lexicon.slope, lexicon.intercept, sum(n for _, _, n in points)
    if not total or not lexicon.weights:
        return lexicon
    for _ in range(50):
        ga, gb, haa, hab, hbb = 1e-3 * a * total, 0.0, 1e-3 * total, 0.0, 1e-6 * total
        for x, y, n in points:
            q = 1 / (1 + exp(-max(-500.0, min(500.0, a * x + b))))
            g, h = n * (q - y), n * max(q * (1 - q), 1e-9)
            ga, gb, haa, hab, hbb = ga + g * x, gb + g, haa + h * x**2, hab + h * x, hbb + h
        det = haa * hbb - hab * hab
        step = ((hbb * ga - hab * gb) / det, (haa * gb - hab * ga) / det)
        size = max(1.0, abs(step[0]), abs(step[1]))
        a, b = a - step[0] / size, b - step[1] / size
    return replace(lexicon, slope=a, intercept=b)
