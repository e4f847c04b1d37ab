"""Score texts for toxicity with a subsequence string kernel and a support vector machine.

Two character windows are alike if they share groups of four letters in the same order,
also with other characters between them; each such gap lowers a group's weight. So an
insult matches with characters inserted, and with other endings. Letters that each stand
alone are drawn together first, so it also matches when it is wholly spaced out. The
machine is trained on sentences of labelled documents, in the space that the kernel spans
with a few landmark words (the Nystroem method). There it is linear, so the whole model
folds into one weight for each letter group, and a text is scored in one pass: its score
is that of its worst window.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations, groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import materialise, read_table

WINDOW = 8           # letter groups start at this many places of a window; a power of two
GAP_WEIGHT = 0.4     # for each character skipped inside a group
REACH = 5            # distance of a group's last letter from its first
_GROUPS = [(*places, GAP_WEIGHT ** (places[-1] - 3)) for places in combinations(range(1, REACH + 1), 3)]
_BLOCK = 1 << 20     # characters of short texts that are scored together
# Pieces of a long sentence: up to 2,000 characters every 1,900, so that no word is lost at a cut.
_PIECES = r"(?s)(?=(.{1,2000})).{1,1900}"
_STEP = 1 << 15      # places scored at once, few enough to stay in the processor's cache

# Letters a-z are 1 to 26, in either case; white space is 27, so that a word's start counts;
# all else is 0 and only ever a gap. An accented Latin letter is two bytes: the first is
# left out and the second, by its last five bits, stands for the letter without accent.
_PLAIN = "aaaaaaaceeeeiiiidnooooooouuuuyts"
_CODES = np.zeros(256, np.int64)
for _letter in range(26):
    _CODES[[ord("a") + _letter, ord("A") + _letter]] = _letter + 1
_CODES[[32, *range(9, 14)]] = 27
_CODES[128:192] = [ord(_PLAIN[_byte % 32]) - ord("a") + 1 for _byte in range(64)]
_LETTER = (_CODES > 0) & (_CODES < 27)


def _spacing(data: np.ndarray) -> np.ndarray:
    """Where one to three other characters part two letters that stand alone, as in 'w o r d'."""
    letter = _LETTER[data]
    alone = np.flatnonzero(letter[1:-1] & ~letter[:-2] & ~letter[2:]) + 1
    near = np.diff(alone) <= 4
    places = alone[:-1][near, None] + np.arange(1, 4)
    return places[places < alone[1:][near, None]]


def _joined(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts.

    Each stands between spaces, with room for a whole window after its last letter. What
    parts single letters is left out.
    """
    room = b" " + bytes(WINDOW + REACH)
    data = np.frombuffer(b"".join(b"\xff " + (text or "").encode("utf-8", "surrogatepass") + room for text in texts),
                         np.uint8)
    marks, left_out = np.flatnonzero(data == 255), np.flatnonzero(data >= 192)
    data, marks = data[data < 192], marks - np.searchsorted(left_out, marks)
    spacing = _spacing(data)
    return np.delete(data, spacing), marks - np.searchsorted(spacing, marks)


def _codes(text: str | None) -> np.ndarray:
    """The letter codes of one text."""
    return _CODES[_joined([text])[0]]


def _groups(codes: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """For each way to skip characters, the letter group that starts at every place, and its weight."""
    count = len(codes) - REACH
    shifted = [codes[place:place + count] for place in range(REACH + 1)]
    for a, b, c, weight in _GROUPS:
        yield shifted[0] << 15 | shifted[a] << 10 | shifted[b] << 5 | shifted[c], weight


class Landmarks:
    """The landmarks' letter groups: their weights at unit length, and where each group's stand."""

    def __init__(self, words: list[str]):
        found = []
        for word in words:
            groups, weights = zip(*((groups, np.full(len(groups), weight)) for groups, weight in _groups(_codes(word))))
            groups, weights = np.concatenate(groups), np.concatenate(weights)
            letters = np.all([groups >> shift & 31 for shift in (0, 5, 10, 15)], axis=0)
            found.append((groups[letters], weights[letters]))
        known = np.unique(np.concatenate([groups for groups, _ in found]))
        self.places = np.zeros(1 << 20, np.int32)
        self.places[known] = np.arange(1, len(known) + 1)
        self.profiles = np.zeros((len(words), len(known) + 1), np.float32)
        for row, (groups, weights) in enumerate(found):
            np.add.at(self.profiles[row], self.places[groups], weights)
        self.profiles /= np.maximum(1e-9, np.linalg.norm(self.profiles, axis=1, keepdims=True))

    def kernel(self, window: np.ndarray) -> np.ndarray:
        """The kernel of a window's codes with each landmark."""
        return sum(weight * self.profiles[:, self.places[groups]].sum(axis=1) for groups, weight in _groups(window))


@dataclass
class ToxicityModel:
    """Letter-group weights and offset of a trained machine; positive scores are toxic."""

    weights: np.ndarray
    offset: float

    def windows(self, codes: np.ndarray) -> np.ndarray:
        """The score of the window at every place."""
        single = np.zeros(len(codes) - REACH, np.float32)
        for groups, weight in _groups(codes):
            single += np.float32(weight) * self.weights[groups]
        width = 1
        while width < WINDOW:
            single, width = single[:-width] + single[width:], 2 * width
        return single + np.float32(self.offset)

    def margins(self, texts: Sequence[str | None]) -> np.ndarray:
        """The score of each text's worst window."""
        worst, reach = [np.zeros(0, np.float32)], WINDOW + REACH - 1
        blocks = np.cumsum([len(text or "") for text in texts]) // _BLOCK
        for _, members in groupby(zip(blocks, texts), key=lambda member: member[0]):
            data, starts = _joined([text for _, text in members])
            scores = np.concatenate([self.windows(_CODES[data[at:at + _STEP + reach]])
                                     for at in range(0, len(data) - reach, _STEP)])
            bounds = np.repeat(starts, 2)[1:]
            bounds[::2], bounds[1::2] = starts, starts[1:] - reach
            worst.append(np.maximum.reduceat(scores, bounds)[::2])
        return np.concatenate(worst)

    def between(self, toxic: list[str], worst: list[str], clean_documents: int) -> ToxicityModel:
        """The model with its offset moved to where the fewest toxic sentences and clean documents go wrong.

        ``worst`` are the highest-scoring sentences of all clean documents.
        """
        bad, good = (np.sort(self.margins(texts)) for texts in (toxic, worst))
        limits = np.unique(np.concatenate([bad, good]))
        limits = np.append((limits[1:] + limits[:-1]) / 2, limits[-1] + 1)
        wrong = (np.searchsorted(bad, limits) / len(bad)
                 + (len(good) - np.searchsorted(good, limits)) / max(1, clean_documents))
        least = limits[wrong <= wrong.min() + 1e-3]
        return ToxicityModel(self.weights, self.offset - float(least[len(least) // 2]))

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        """Between 0 and 1 for each text; one without letters scores like a harmless one."""
        return 1 / (1 + np.exp(-4 * np.clip(self.margins(texts).astype(np.float64), -9, 9)))


def _separate(points: np.ndarray, signs: np.ndarray, softness: float = 1e-3) -> np.ndarray:
    """A linear machine with squared hinge loss, by Newton steps; the last weight is the offset."""
    points = np.hstack([points, np.ones((len(points), 1))])
    share = np.where(signs > 0, 0.5 / max(1, (signs > 0).sum()), 0.5 / max(1, (signs < 0).sum()))
    ridge = softness * np.eye(points.shape[1])
    ridge[-1, -1] = 1e-9
    loss = lambda tried: share @ np.maximum(0, 1 - signs * (points @ tried)) ** 2 + tried @ ridge @ tried
    weights = np.zeros(points.shape[1])
    for _ in range(100):
        active = signs * (points @ weights) < 1
        held = points[active] * share[active, None]
        step = np.linalg.solve(ridge + held.T @ points[active], held.T @ signs[active]) - weights
        length, now = 1.0, loss(weights)
        while length > 1e-6 and loss(weights + length * step) > now:
            length /= 2
        weights = weights + length * step
        if now - loss(weights) < 1e-9:
            break
    return weights


def distinct_landmarks(words: list[str], most: int, alike: float = 0.6) -> list[str]:
    """The first words that are not alike by the kernel, so that no family of words takes all places."""
    profiles, chosen = Landmarks(words).profiles, []
    for row in range(len(words)):
        if len(chosen) < most and (not chosen or (profiles[chosen] @ profiles[row]).max() < alike):
            chosen.append(row)
    return [words[row] for row in chosen]


class Trainer:
    """Trains on sentences by their worst window, as a toxic sentence is mostly harmless."""

    def __init__(self, insults: list[str], common: list[str]):
        self.landmarks = Landmarks(insults + common)
        profiles = self.landmarks.profiles
        values, vectors = np.linalg.eigh(profiles.astype(np.float64) @ profiles.T)
        self.whiten = vectors[:, values > 1e-4] / np.sqrt(values[values > 1e-4])
        self.model = ToxicityModel(profiles[:len(insults)].max(axis=0)[self.landmarks.places], 0.0)
        # Most windows share nothing with any landmark; they count as harmless as well.
        self.harmless = np.zeros((1000, self.whiten.shape[1]))

    def _points(self, sentences: list[str]) -> np.ndarray:
        rows = []
        for sentence in sentences:
            codes = _codes(sentence)
            at = int(self.model.windows(codes).argmax())
            rows.append(self.landmarks.kernel(codes[at:at + WINDOW + REACH]))
        return np.stack(rows) @ self.whiten

    def train(self, toxic: list[str], clean: list[str]) -> ToxicityModel:
        """Fit anew; the harmless windows of earlier calls stay."""
        bad = self._points(toxic)
        self.harmless = np.vstack([self.harmless, self._points(clean)])
        weights = _separate(np.vstack([bad, self.harmless]), np.repeat([1.0, -1.0], [len(bad), len(self.harmless)]))
        folded = ((self.whiten @ weights[:-1]) @ self.landmarks.profiles).astype(np.float32)
        folded[0] = 0
        self.model = ToxicityModel(folded[self.landmarks.places], float(weights[-1]))
        return self.model


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_documents: int = 20_000, max_sentences: int = 3_000,
                 max_landmarks: int = 128, rounds: int = 5) -> ToxicityModel:
    """Train on the documents that ``labels`` (doc_id, toxic) marks.

    At most ``max_documents`` labelled documents take part, half of them toxic, picked by
    a hash of their id. A word is typical of toxic sentences if it occurs in different
    ones far more often than chance and the size of the vocabulary allow. At most
    ``max_sentences`` toxic sentences with such a word come to the driver, and in each of
    the ``rounds`` as many harmless ones: those that the model so far finds worst among
    all sentences of the sample. Long sentences count as overlapping pieces. Rows without a
    label are left out. If no typical word is found, every text gets the same low score.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "toxic").distinct()
    picked = [known.where(kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents // 2)
              for kind in (F.col("toxic") == 1, F.col("toxic") != 1)]
    sample = F.broadcast(picked[0].union(picked[1]))
    sentences = materialise(
        docs.select("doc_id", "text").join(sample, "doc_id")
        .select("toxic", F.explode(F.split("text", r"(?<=[.!?])\s+|\n")).alias("sentence"))
        .withColumn("sentence", F.explode(F.when(F.length("sentence") <= 2000, F.array("sentence"))
                                          .otherwise(F.regexp_extract_all("sentence", F.lit(_PIECES), F.lit(1)))))
        .where(F.length("sentence") >= 3)
        .groupBy("sentence").agg(F.max(F.col("toxic") == 1).alias("toxic")))
    in_words = F.array_distinct(F.regexp_extract_all(F.lower("sentence"), F.lit(r"\p{L}{3,}"), F.lit(0)))
    counts = materialise(sentences.select("toxic", F.explode(in_words).alias("word")).groupBy("word")
                         .agg(F.count_if("toxic").alias("bad"), F.count_if(~F.col("toxic")).alias("good")))
    totals = sentences.agg(F.count_if("toxic"), F.count(F.lit(1))).first()
    chance = min(0.99, max(1e-6, totals[0] / max(1, totals[1])))
    surprise = F.col("bad") * F.log(F.col("bad") / (F.col("bad") + F.col("good")) / F.lit(chance))
    typical = [row.word for row in counts.where(F.col("bad") > 9 * F.col("good"))
               .where(surprise > float(np.log(max(2, counts.count()))) + 1)
               .orderBy(surprise.desc(), "word").limit(10 * max_landmarks).collect()]
    if not typical:
        return ToxicityModel(np.zeros(1 << 20, np.float32), -1.0)
    insults = distinct_landmarks(typical, max_landmarks // 2)
    common = [row.word for row in counts.where(F.col("bad") <= F.col("good")).orderBy(F.desc("good"), "word")
              .limit(max_landmarks - len(insults)).collect()]
    marked = F.col("toxic") & F.arrays_overlap(in_words, F.array(*map(F.lit, typical)))
    toxic = [row.sentence for row in sentences.where(marked).orderBy(F.xxhash64("sentence"), "sentence")
             .limit(max_sentences).select("sentence").collect()]
    trainer, clean = Trainer(insults, common), sentences.where(~F.col("toxic"))

    def worst() -> list[str]:
        score = toxicity_score(trainer.model, F.col("sentence"))
        return [row.sentence for row in clean.orderBy(score.desc(), "sentence").limit(max_sentences)
                .select("sentence").collect()] or [""]

    for _ in range(rounds):
        trainer.train(toxic, worst())
    return trainer.model.between(toxic, worst(), picked[1].count())


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """The model's score of a text column."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts), dtype="float64")

    return score(text)


def training_labels(labels: DataFrame) -> DataFrame:
    """The labels to learn from: one document in five, by a checksum of its id, is held out."""
    return labels.where(~held_out(F.col("doc_id")))


def held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score below 0.5, columns unchanged."""
    model = fit_toxicity(docs, training_labels(labels))
    return docs.where(toxicity_score(model, F.col("text")) < 0.5)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, training_labels(read_table(spark, data_dir, "labels")))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
