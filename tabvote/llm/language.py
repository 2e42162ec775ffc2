"""Language of texts by a linear-chain conditional random field over their words.

Every word gets a score for each language from its first and last letters, its
letter triples and the word itself; transitions between languages are learned too.
Forward-backward then gives each word's language probabilities in its context, so
text that switches languages is labelled word by word.  A document's language is
the one its words add up to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabvote.llm.sampling import held_out, labelled_sample
from tabvote.llm.words import Words, mix, range_hashes, split_words
from tabvote.sources.tables import read_table

PER_LANGUAGE = 250     # labelled documents of each language the model is fitted on
PIECE_WORDS = 32       # words of a text that are run in one go; messages pass from piece to piece
EPOCHS = 12
UNKNOWN = "und"
_BITS = 16             # hashed features share this many weights per language
_SLICE_ROWS = 256

_LETTERS = np.zeros(256, bool)
_LETTERS[65:91] = _LETTERS[97:123] = _LETTERS[128:] = True


class Features:
    """Hashed features of a batch of words: a fixed number for each word, and its letter triples."""

    def __init__(self, texts):
        self.words: Words = split_words(pc.utf8_lower(texts.cast(pa.large_string())), _LETTERS)
        data, starts, ends = self.words.data, self.words.starts, self.words.ends
        short = np.uint64(64 - _BITS)
        fixed = [range_hashes(data, starts, ends)]
        for size in (2, 3, 4):
            fixed.append(range_hashes(data, starts, np.minimum(starts + size, ends)) ^ np.uint64(size << 50))
            fixed.append(range_hashes(data, np.maximum(ends - size, starts), ends) ^ np.uint64(size << 60))
        self.fixed = [(h >> short).astype(np.int64) for h in fixed]
        wide = data.astype(np.uint64)
        triples = mix(wide[:-2] | wide[1:-1] << np.uint64(8) | wide[2:] << np.uint64(16)) >> short if len(data) > 2 else wide[:0]
        sizes = np.maximum(ends - starts - 2, 0)
        self.owner = np.repeat(np.arange(len(starts)), sizes)
        at = np.arange(len(self.owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(starts, sizes)
        self.triples, self.sizes = triples[at].astype(np.int64), sizes

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Score of each word for each language."""
        total = np.zeros((len(self.sizes), weights.shape[1]), np.float32)
        for ids in self.fixed:
            total += weights[ids]
        has = np.flatnonzero(self.sizes)
        if len(has):
            total[has] += np.add.reduceat(weights[self.triples], (np.cumsum(self.sizes) - self.sizes)[has], axis=0)
        return total

    def gradient(self, error: np.ndarray) -> np.ndarray:
        """What each feature weight gains from the words' errors."""
        out = np.zeros((1 << _BITS, error.shape[1]))
        for k in range(error.shape[1]):
            for ids in self.fixed:
                out[:, k] += np.bincount(ids, error[:, k], 1 << _BITS)
            out[:, k] += np.bincount(self.triples, error[self.owner, k], 1 << _BITS)
        return out


def _piece_messages(local: np.ndarray, inside: np.ndarray, step: np.ndarray, begin: np.ndarray, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each piece hears from the words before it and from those after it.

    A piece acts on a message as one matrix.  All matrices are built side by side;
    then messages go from piece to piece, in all rows at once.  ``begin`` is the
    first piece of each row.
    """
    enter, leave = np.ones((2, len(local), len(step)))
    if pieces.max(initial=0) < 2:
        return enter, leave
    held = np.flatnonzero(np.repeat(pieces > 1, pieces))
    spot = np.zeros(len(local), np.int64)
    spot[held] = np.arange(len(held))
    through = np.eye(len(step)) * local[held, 0, None, :]
    for t in range(1, PIECE_WORDS):
        moved = (through @ step) * local[held, t, None, :]
        through = np.where(inside[held, t, None, None], moved / moved.sum((1, 2), keepdims=True), through)
    for k in range(1, pieces.max()):
        at = begin[pieces > k] + k
        message = (enter[at - 1, None] @ through[spot[at - 1]])[:, 0] @ step
        enter[at] = message / message.sum(1, keepdims=True)
    for k in range(pieces.max() - 1, 0, -1):
        at = begin[pieces > k] + k
        message = (through[spot[at]] @ leave[at, :, None])[..., 0] @ step.T
        leave[at - 1] = message / message.sum(1, keepdims=True)
    return enter, leave


def chain_marginals(scores: np.ndarray, first: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language probabilities of every word, and expected transitions, by forward-backward.

    ``first`` is the first word of each row, and each row is one chain.  Rows are
    cut into pieces of ``PIECE_WORDS`` words, all of which are run side by side
    once they have the messages of their neighbours.
    """
    counts, n = np.diff(first), scores.shape[1]
    pieces = -(-counts // PIECE_WORDS)
    row_begin = np.cumsum(pieces) - pieces
    number = np.arange(pieces.sum()) - np.repeat(row_begin, pieces)
    begin = np.repeat(first[:-1], pieces) + PIECE_WORDS * number
    length = np.minimum(np.repeat(first[1:], pieces) - begin, PIECE_WORDS)
    place = np.minimum(begin[:, None] + np.arange(PIECE_WORDS), max(len(scores) - 1, 0))
    inside = np.arange(PIECE_WORDS) < length[:, None]
    local = np.where(inside[..., None], np.exp(scores - scores.max(1, keepdims=True))[place], 1.0)
    step = np.exp(moves)
    enter, leave = _piece_messages(local, inside, step, row_begin, pieces)
    ahead, back = np.zeros_like(local), np.ones_like(local)
    ahead[:, 0] = enter * local[:, 0]
    ahead[:, 0] /= ahead[:, 0].sum(1, keepdims=True)
    back[:, -1] = leave
    for t in range(1, PIECE_WORDS):
        a = (ahead[:, t - 1] @ step) * local[:, t]
        ahead[:, t] = a / a.sum(1, keepdims=True)
    for t in range(PIECE_WORDS - 2, -1, -1):
        b = (back[:, t + 1] * local[:, t + 1]) @ step.T
        back[:, t] = np.where(inside[:, t + 1, None], b / b.sum(1, keepdims=True), 1.0)
    both = ahead * back
    both /= both.sum(2, keepdims=True)
    out = np.zeros((len(scores), n))
    out[place[inside]] = both[inside]

    def expected(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left[..., :, None] * step * right[..., None, :]
        return pairs / pairs.sum((-2, -1), keepdims=True)

    later = np.flatnonzero(number)
    heard = local * back
    return out, (expected(ahead[:, :-1], heard[:, 1:])[inside[:, 1:]].sum(0)
                 + expected(ahead[later - 1, -1], heard[later, 0]).sum(0))


class LanguageModel:
    """Feature weights and transition scores of a fitted field."""

    def __init__(self, languages: list[str]):
        self.languages = languages
        self.weights = np.zeros((1 << _BITS, len(languages)), np.float32)
        self.moves = np.zeros((len(languages), len(languages)))

    def fit(self, texts, labels: list[str]) -> None:
        """Raises the likelihood of labelling all words of a text with its language, by adaptive steps."""
        features = Features(texts)
        row, wanted = features.words.row, np.array([self.languages.index(x) for x in labels])
        truth = np.eye(len(self.languages))[wanted[row]]
        seen, seen_moves = np.full(self.weights.shape, 1e-6), np.full(self.moves.shape, 1e-6)
        pairs = np.bincount(wanted, np.maximum(features.words.counts - 1, 0), len(self.languages))
        for _ in range(EPOCHS):
            given, moved = chain_marginals(features.scores(self.weights), features.words.first, self.moves)
            up = features.gradient(truth - given) - 0.01 * self.weights
            seen += up ** 2
            self.weights += (0.3 * up / np.sqrt(seen)).astype(np.float32)
            up = np.diag(pairs) - moved - len(row) * 0.01 * self.moves
            seen_moves += up ** 2
            self.moves += 0.3 * up / np.sqrt(seen_moves)

    def word_languages(self, texts) -> tuple[Words, np.ndarray]:
        """The words (runs of letters) of each text, and each word's language probabilities."""
        features = Features(texts)
        return features.words, chain_marginals(features.scores(self.weights), features.words.first, self.moves)[0]

    def predict(self, texts) -> tuple[list[str], np.ndarray]:
        """Language of each text and its share of the words' probability."""
        words, given = self.word_languages(texts)
        sums = np.r_[np.zeros((1, len(self.languages))), np.cumsum(given, axis=0)]
        share = (sums[words.first[1:]] - sums[words.first[:-1]]) / np.maximum(words.counts, 1)[:, None]
        best = share.argmax(1)
        names, scores = [self.languages[k] for k in best], np.clip(share.max(1), 0, 1)
        ascii_letter = pc.match_substring_regex(texts, "[A-Za-z]").to_numpy(zero_copy_only=False)
        for k in np.flatnonzero(~ascii_letter):
            if not any(map(str.isalpha, texts[int(k)].as_py())):
                names[k], scores[k] = UNKNOWN, 0.0
        return names, scores


def fit_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """A model fitted on at most ``PER_LANGUAGE`` documents of each language outside the held-out fold."""
    sample = labelled_sample(docs, docs.select(key, F.col(lang).alias("label")), PER_LANGUAGE, key, text)
    labels = sample.column("label").to_pylist()
    model = LanguageModel(sorted(set(labels)))
    if len(model.languages) > 1:
        model.fit(sample.column("text").fill_null(""), labels)
    return model


def label_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, lang_pred, score) for every row; ``und`` with score 0 for texts that are null or have no letter."""
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, _SLICE_ROWS):
                part = batch.slice(k, _SLICE_ROWS)
                if model.languages:
                    names, scores = model.predict(part.column(1).fill_null(""))
                else:
                    names, scores = [UNKNOWN] * len(part), np.zeros(len(part))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names, pa.string()), pa.array(scores)],
                                                 ["key", "lang_pred", "score"])

    kind = dict(docs.dtypes)[key]
    return (docs.select(F.col(key), F.col(text).cast("string")).mapInArrow(label, f"key {kind}, lang_pred string, score double")
            .withColumnRenamed("key", key))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read_table(spark, folder, "documents")
    return label_languages(docs, fit_languages(docs)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
