"""Toxicity of documents by a weighted grammar over clauses.

Words become symbols: insult, threat, target, negation or reporting verb.  Small
finite-state transducers, composed into one, rewrite an insult by what stands
around it in its clause: aimed at someone, negated, or reported from someone else.
A document's score is the logistic sum of what its matched clauses weigh.  Insults
known beforehand are English; others are word stems learned from labelled rows, as
are the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabvote.llm.sampling import held_out, labelled_sample
from tabvote.llm.words import Words, range_hashes, split_words
from tabvote.sources.tables import read_table

PER_LABEL = 3000   # labelled documents of each class the grammar is fitted on
STEM_BYTES = range(4, 13)
MIN_SUPPORT = 4    # toxic documents that only this stem explains
MAX_CLEAN = 0.1    # of a stem's documents that may be clean

# Words of each symbol; every form is listed.
LEXICON = {
    "insult": "idiot idiots moron morons loser losers clown clowns scum trash stupid worthless pathetic disgusting dumb imbecile "
              "imbeciles fool fools jerk jerks creep creeps filth vermin garbage bastard bastards asshole assholes bitch retard",
    "threat": "kill hurt destroy beat murder stab shoot punch strangle burn",
    "target": "you your youre he she they him her them this these those u",
    "negation": "not never no isnt arent wasnt dont doesnt nor without",
    "report": "said says called calls wrote writes claimed claims quoted quotes reported alleged told",
}
SYMBOLS = ["other", *LEXICON]
OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
AIMED, NEGATED, REPORTED, AIMED_THREAT = range(6, 10)
EVENTS = [INSULT, AIMED, NEGATED, REPORTED, AIMED_THREAT]
# Base and event weights before any labels are seen.  One bare insult is not enough; aiming it adds to it.
PRIOR = np.array([-3.0, 3.0, 3.0, 0.0, 0.0, 7.0])

_LETTERS = np.zeros(256, bool)
_LETTERS[65:91] = _LETTERS[97:123] = _LETTERS[128:] = True
_STOPS = np.zeros(256, bool)
_STOPS[list(b".,;:!?\n()")] = True


@dataclass(frozen=True)
class Transducer:
    """Deterministic transducer: (state, symbol) to (state, output), from state 0; others copy the symbol and stay."""

    arcs: dict[tuple[int, int], tuple[int, int]]

    def step(self, state: int, symbol: int) -> tuple[int, int]:
        return self.arcs.get((state, symbol), (state, symbol))

    def then(self, after: Transducer) -> Transducer:
        """The composition: ``after`` reads what this one writes."""
        known, arcs, todo = {(0, 0): 0}, {}, [(0, 0)]
        while todo:
            pair = todo.pop()
            for symbol in range(AIMED_THREAT + 1):
                own, middle = self.step(pair[0], symbol)
                other, out = after.step(pair[1], middle)
                if (own, other) not in known:
                    known[own, other] = len(known)
                    todo.append((own, other))
                arcs[known[pair], symbol] = known[own, other], out
        return Transducer(arcs)

    def run(self, symbols: list[int]) -> list[int]:
        state, out = 0, []
        for s in symbols:
            state, o = self.step(state, s)
            out.append(o)
        return out


# A negation reaches three words ahead.
NEGATIONS = Transducer({(0, NEGATION): (3, NEGATION)} | {(k, NEGATION): (3, NEGATION) for k in (1, 2, 3)}
                       | {(k, INSULT): (k - 1, NEGATED) for k in (1, 2, 3)} | {(k, THREAT): (k - 1, OTHER) for k in (1, 2, 3)}
                       | {(k, s): (k - 1, s) for k in (1, 2, 3) for s in (OTHER, TARGET, REPORT)})
# A reporting verb holds for the rest of its clause.
REPORTS = Transducer({(0, REPORT): (1, REPORT), (1, INSULT): (1, REPORTED), (1, THREAT): (1, OTHER)})
# Someone named before an insult, or after a threat, is its target.
TARGETS = Transducer({(0, TARGET): (1, TARGET), (1, INSULT): (1, AIMED), (0, THREAT): (2, THREAT), (1, THREAT): (2, THREAT),
                      (2, TARGET): (1, AIMED_THREAT), (2, INSULT): (2, AIMED)})
GRAMMAR = NEGATIONS.then(REPORTS).then(TARGETS)


def _words(texts) -> Words:
    return split_words(pc.utf8_lower(texts.cast(pa.large_string())), _LETTERS)


def _stem_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Words of at least ``size`` bytes, and the hash of their first ``size``."""
    long = np.flatnonzero(words.ends - words.starts >= size)
    return long, range_hashes(words.data, words.starts[long], words.starts[long] + size)


class ToxicityModel:
    """Lexicon, learned stems and event weights."""

    def __init__(self):
        listed = [(w, k) for k, names in enumerate(LEXICON.values(), 1) for w in names.split()]
        words = split_words(pa.array([w for w, _ in listed]))
        hashes = range_hashes(words.data, words.starts, words.ends)
        order = np.argsort(hashes)
        self.known, self.symbols = hashes[order], np.array([k for _, k in listed], np.uint8)[order]
        self.stems: dict[int, np.ndarray] = {}
        self.weights = PRIOR

    def features(self, texts) -> np.ndarray:
        """Per document, 1 and the logarithm of one more than each event's count; aimed insults count among all too."""
        words = _words(texts)
        hashes = range_hashes(words.data, words.starts, words.ends)
        place = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        symbols = np.where(self.known[place] == hashes, self.symbols[place], 0).astype(np.uint8)
        for size, stems in self.stems.items():
            long, heads = _stem_hashes(words, size)
            symbols[long[np.isin(heads, stems)]] = INSULT
        counts = np.zeros((len(texts), AIMED_THREAT + 1))
        if len(symbols):
            stops, row = np.r_[0, np.cumsum(_STOPS[words.data])], words.row
            new = np.r_[True, (stops[words.starts[1:]] > stops[words.ends[:-1]]) | (row[1:] != row[:-1])]
            begins = np.flatnonzero(new)
            clause = np.cumsum(new) - 1
            for c in np.unique(clause[(symbols == INSULT) | (symbols == THREAT)]).tolist():
                to = begins[c + 1] if c + 1 < len(begins) else len(symbols)
                for event in GRAMMAR.run(symbols[begins[c]:to].tolist()):
                    counts[row[begins[c]], event] += 1
        counts[:, INSULT] += counts[:, AIMED]
        return np.c_[np.ones(len(texts)), np.log1p(counts[:, EVENTS])]

    def scores(self, texts) -> np.ndarray:
        return 1 / (1 + np.exp(-self.features(texts) @ self.weights))

    def learn_stems(self, texts, toxic: np.ndarray) -> None:
        """Adds stems that toxic documents without a known insult have and clean ones lack.

        The stem that explains most is taken first and what it explains is set
        aside, so that other words of the same documents gain nothing.
        """
        words = _words(texts)
        open_docs = toxic & (self.features(texts)[:, 1:].sum(1) == 0)
        docs, stems, sizes = [], [], []
        for size in STEM_BYTES:
            long, heads = _stem_hashes(words, size)
            pairs = np.unique(np.stack([heads, words.row[long].astype(np.uint64)]), axis=1) if len(long) else np.zeros((2, 0), np.uint64)
            stem, which = np.unique(pairs[0], return_inverse=True)
            of = pairs[1].astype(np.int64)
            hits, clean = np.bincount(which, open_docs[of]), np.bincount(which, ~toxic[of])
            pure = (hits >= MIN_SUPPORT) & (clean <= MAX_CLEAN * hits)
            docs.append(of[pure[which]])
            stems.append(pairs[0][pure[which]])
            sizes.append(np.full(len(docs[-1]), size))
        docs, stems, sizes = np.concatenate(docs), np.concatenate(stems), np.concatenate(sizes)
        while len(docs):
            left = open_docs[docs]
            docs, stems, sizes = docs[left], stems[left], sizes[left]
            found, at, count = np.unique(stems, return_index=True, return_counts=True)
            if not len(found) or count.max() < MIN_SUPPORT:
                break
            best = max(range(len(found)), key=lambda k: (count[k], sizes[at[k]], found[k]))
            size = int(sizes[at[best]])
            self.stems[size] = np.append(self.stems.get(size, np.zeros(0, np.uint64)), found[best])
            open_docs[docs[stems == found[best]]] = False

    def learn_weights(self, texts, toxic: np.ndarray) -> None:
        """Logistic regression by Newton's method; events the labels say little about stay near ``PRIOR``."""
        x, y, w = self.features(texts), toxic.astype(float), PRIOR.copy()
        penalty = np.diag([0.01, *[1.0] * len(EVENTS)])
        for _ in range(30):
            p = 1 / (1 + np.exp(-x @ w))
            w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ (w - PRIOR))
        self.weights = w


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> ToxicityModel:
    """A model fitted on at most ``PER_LABEL`` documents of each class outside the held-out fold.

    ``labels`` has the key and ``toxic`` (0 or 1).  Unless both classes occur, the
    model has the listed words and the prior weights.
    """
    model = ToxicityModel()
    sample = labelled_sample(docs, labels.select(key, F.col("toxic").alias("label")), PER_LABEL, key, text)
    texts, toxic = sample.column("text").fill_null(""), sample.column("label").to_numpy() == 1
    if toxic.any() and not toxic.all():
        model.learn_stems(texts, toxic)
        model.learn_weights(texts, toxic)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score) for every row; a null or empty text scores as one without matches, repeated rows score alike."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                part = batch.slice(k, 1000)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(model.scores(part.column(1).fill_null("")))], ["key", "score"])

    kind = dict(docs.dtypes)[key]
    return (docs.select(F.col(key), F.col(text).cast("string")).mapInArrow(score, f"key {kind}, score double")
            .withColumnRenamed("key", key))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = read_table(spark, folder, "documents")
    scored = score_toxicity(docs, fit_toxicity(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
