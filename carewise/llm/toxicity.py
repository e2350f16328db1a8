"""Toxicity scores of sentences and documents, learned from labels of whole documents.

Labels say whether a document is toxic, not where. Each sentence gets a
probability from its words, and a document is toxic if at least one sentence
is: the probabilities are combined by noisy-or. Fitting the documents' labels
through that combination teaches the model which sentences are to blame.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewise.llm.common import hashed_sample, map_texts, written
from carewise.llm.decontamination import _FOLD

N_FEATURES = 1 << 18  # words are told apart by a hash of this size
SAMPLE_DOCUMENTS = 6000  # labelled documents that the model is fitted to, at most twice as many
REMEMBERED_WORDS = 1 << 19
MIN_SHARE = 0.1  # of the sample, for the rarer label
MIN_DOCUMENTS, MIN_DEVIATIONS = 8, 4.0  # a feature needs that many documents, and to stand out that much
_SENTENCE = re.compile(r"[^.!?\n]*")
_ENDS = bytes(0x0A if chr(b) in ".!?\n" else f for b, f in enumerate(_FOLD))


def word_features(word: bytes) -> tuple[int, int, int]:
    """Feature numbers of a word: itself, and its beginnings, which inflected forms share."""
    text = word.decode()
    return tuple(zlib.crc32(part.encode()) % N_FEATURES for part in (f"={text}", text[:4], text[:5]))


class WordFeatures(dict):
    """What ``value`` makes of a word's features, remembered while memory allows."""

    def __init__(self, value=lambda features: features):
        super().__init__()
        self.value = value

    def __missing__(self, word: bytes):
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        self[word] = made = self.value(word_features(word))
        return made


def split_sentences(text: str | None) -> tuple[list[bytes], np.ndarray]:
    """All words in order, and the number of words of each sentence, empty ones included."""
    folded = text.encode().translate(_ENDS) if text else b""
    return folded.split(), np.array(list(map(len, map(bytes.split, folded.split(b"\n")))), np.int64)


@dataclass
class ToxicityModel:
    """One weight per feature and one bias for all sentences."""

    weights: np.ndarray
    bias: float

    def word_weights(self) -> WordFeatures:
        return WordFeatures(lambda features: float(self.weights[list(features)].sum()))

    def score(self, text: str | None, known: WordFeatures) -> tuple[float, list[int]]:
        """Probability of toxic, and the start and end of each sentence that is more likely toxic than not."""
        words, lengths = split_sentences(text)
        weights = np.fromiter(map(known.__getitem__, words), float, len(words))
        sums = self.bias + np.bincount(np.repeat(np.arange(len(lengths)), lengths), weights, minlength=len(lengths))
        sums[lengths == 0] = -np.inf  # nothing said
        probability = float(-np.expm1(-np.logaddexp(0, sums).sum()))
        blamed = []
        if (sums > 0).any():
            spans = [m.span() for m in _sentences(text)]
            blamed = [x for i in np.flatnonzero(sums > 0) for x in spans[i]]
        return min(max(probability, 0.0), 1.0), blamed


def _sentences(text: str):
    """The stretches between sentence ends, empty ones included."""
    at = 0
    while at <= len(text):
        match = _SENTENCE.match(text, at)
        yield match
        at = match.end() + 1


def telling_features(documents: DataFrame) -> list[int]:
    """Numbers of the features that occur in toxic documents more or less often than chance would have it.

    ``documents`` has the distinct ``features`` of each and its ``label``.
    """
    rate = documents.agg(F.avg("label")).first()[0] or 0.0
    counted = documents.select("label", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.count("*").alias("seen"), F.sum("label").alias("toxic")
    )
    spread = F.sqrt(F.greatest(F.col("seen") * (rate * (1 - rate)), F.lit(1e-9)))
    stands_out = F.abs(F.col("toxic") - F.col("seen") * rate) >= MIN_DEVIATIONS * spread
    found = counted.filter((F.col("seen") >= MIN_DOCUMENTS) & stands_out).select("feature").collect()
    return [r[0] for r in found]


@dataclass
class LabelledText:
    """A document's telling features, the sentence that each stands in, its number of sentences, and its label."""

    features: np.ndarray
    sentences: np.ndarray
    n_sentences: int
    toxic: int


def fit(documents: list[LabelledText], steps: int = 600, penalty: float = 1e-4) -> ToxicityModel:
    """Fit by gradient descent with adaptive steps."""
    documents = [d for d in documents if d.n_sentences]
    if not documents:
        return ToxicityModel(np.zeros(N_FEATURES), -4.0)
    counts = np.array([d.n_sentences for d in documents])
    n_sentences, first = int(counts.sum()), np.cumsum(counts) - counts
    sentence = np.concatenate([d.sentences + at for d, at in zip(documents, first, strict=True)])
    used, features = np.unique(np.concatenate([d.features for d in documents]), return_inverse=True)
    document = np.repeat(np.arange(len(documents)), counts)
    toxic = np.array([d.toxic for d in documents], float)
    theta = np.zeros(len(used) + 1)
    theta[-1] = -np.log(10 * np.mean(counts))  # so that few documents begin as toxic
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        sums = theta[-1] + np.bincount(sentence, theta[features], minlength=n_sentences)
        total = np.bincount(document, np.logaddexp(0, sums), minlength=len(documents))
        # Derivative of the negative log-likelihood by the document's sum of log(1 + exp(sentence)).
        slope = np.where(toxic > 0, -1 / np.expm1(np.clip(total, 1e-9, 500)), 1.0)
        by_sentence = slope[document] / (1 + np.exp(-np.clip(sums, -500, 500)))
        gradient = np.append(np.bincount(features, by_sentence[sentence], minlength=len(used)), by_sentence.sum())
        gradient = gradient / len(documents)
        gradient[:-1] += penalty * theta[:-1]
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient**2 - square)
        theta -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    weights = np.zeros(N_FEATURES)
    weights[used] = theta[:-1]
    return ToxicityModel(weights, float(theta[-1]))


def label_sample(labels: DataFrame, documents: int) -> DataFrame:
    """A seeded sample of about ``documents`` rows of ``id`` and ``label``, in proportion to the labels.

    A label of less than a tenth of the rows gets a tenth of the sample, or all that it has.
    """
    n_rows, n_toxic = labels.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    toxic_share = min(max(n_toxic / max(n_rows, 1), MIN_SHARE), 1 - MIN_SHARE)
    parts = ((1, toxic_share), (0, 1 - toxic_share))
    toxic, other = (
        hashed_sample(labels.filter(F.col("label") == label), "id", round(documents * share), seed=8) for label, share in parts
    )
    return toxic.unionByName(other)


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS, id_col: str = "doc_id",
    text_col: str = "text", label_col: str = "toxic",
) -> ToxicityModel:
    """Fit to a sample of about ``sample_documents`` labelled documents; rows without a label don't count.

    The sample is saved, and the features that tell toxic documents from others
    are counted by Spark; only where these occur is sent to the driver.
    """
    label = (F.col(f"`{label_col}`").cast("int") > 0).cast("int")
    known = labels.select(F.col(f"`{id_col}`").alias("id"), label.alias("label")).dropna()
    chosen = F.broadcast(label_sample(known, sample_documents))  # bounded by the sample's size
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")).join(chosen, "id")
    texts = written(texts, "labelled-texts")

    def distinct():
        known = WordFeatures()
        return lambda batch: [[sorted({x for w in set(split_sentences(t)[0]) for x in known[w]}) for t in batch]]

    telling = frozenset(telling_features(map_texts(texts, "text", distinct, "features array<int>", keep=("label",))))

    def located():
        known = WordFeatures(lambda features: [x for x in features if x in telling])

        def locate(text: str | None) -> tuple[list[int], list[int], int]:
            words, lengths = split_sentences(text)
            lengths = lengths[lengths > 0]
            sentences = np.repeat(np.arange(len(lengths)), lengths).tolist()
            found = [(x, s) for w, s in zip(words, sentences, strict=True) for x in known[w]]
            return [x for x, _ in found], [s for _, s in found], len(lengths)

        return lambda batch: list(zip(*map(locate, batch), strict=True)) or [[]] * 3

    results = "features array<int>, sentences array<int>, n_sentences int"
    rows = map_texts(texts, "text", located, results, keep=("label",)).toArrow()
    columns = (rows[name].combine_chunks() for name in ("features", "sentences", "n_sentences", "label"))
    return fit(
        [
            LabelledText(f.values.to_numpy().astype(np.int64), s.values.to_numpy().astype(np.int64), n.as_py(), label.as_py())
            for f, s, n, label in zip(*columns, strict=True)
        ]
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: ``score``, the probability of toxic, and ``sentences``, the offsets of those to blame.

    ``sentences`` holds start, end, start, end ... in characters. Null and
    wordless texts score 0. Other columns are not read.
    """
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((model.weights.astype(np.float32), model.bias))

    def prepare():
        own = ToxicityModel(*shared.value)
        known = own.word_weights()
        return lambda texts: list(zip(*map(own.score, texts, repeat(known)), strict=True)) or [[], []]

    return map_texts(docs, text_col, prepare, "score double, sentences array<int>", keep=(id_col,))
