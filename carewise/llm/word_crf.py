"""A linear-chain conditional random field over words, with hashed features, fitted and applied in NumPy."""

from __future__ import annotations

import zlib
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

N_FEATURES = 1 << 16
REMEMBERED_WORDS = 1 << 18
STEP_WORDS = 1 << 14


def word_features(word: str) -> list[int]:
    """Feature numbers of a word: the word itself (its place in the lexicon), its affixes and its letter trigrams."""
    text = f"<{word.lower()}>"
    parts = ["=" + text, "^" + text[:3], "^" + text[:4], "$" + text[-3:], "$" + text[-4:]]
    parts += [text[i : i + 3] for i in range(len(text) - 2)]
    return [zlib.crc32(p.encode()) % N_FEATURES for p in parts]


def chain_marginals(scores: np.ndarray, transitions: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """Label probabilities of every position of many sequences laid end to end, by forward-backward.

    ``scores`` has one row per position and ``first`` marks where a sequence
    begins. The positions are cut into blocks that are worked on side by side:
    products of each block's steps carry the messages from block to block, so
    the result is exact whatever the lengths. Also returns what the forward and
    backward passes hold, for the expected transitions.
    """
    n, labels = scores.shape
    steps = max(1, int(np.sqrt(n)))
    blocks = -(-n // steps)
    weight = np.ones((blocks * steps, labels))
    weight[:n] = np.exp(scores - scores.max(axis=1, keepdims=True))
    begins = np.ones(blocks * steps, bool)
    begins[:n] = first
    weight = weight.reshape(blocks, steps, labels).swapaxes(0, 1).copy()
    begins = begins.reshape(blocks, steps).T.copy()
    moves = np.exp(transitions)

    def forward(message, at):  # message: (blocks, ..., labels)
        moved = message @ moves
        fresh = begins[at].reshape(-1, *[1] * (message.ndim - 1))
        moved = np.where(fresh, message.sum(axis=-1, keepdims=True), moved)
        return moved * (weight[at][:, None] if message.ndim == 3 else weight[at])

    product = np.broadcast_to(np.eye(labels), (blocks, labels, labels))
    for at in range(steps):
        product = forward(product, at)
        product = product / product.max(axis=(1, 2), keepdims=True)
    into, out_of = np.ones((blocks, labels)), np.ones((blocks, labels))
    for k in range(1, blocks):
        into[k] = into[k - 1] @ product[k - 1]
        into[k] /= into[k].sum()
    for k in range(blocks - 2, -1, -1):
        out_of[k] = product[k + 1] @ out_of[k + 1]
        out_of[k] /= out_of[k].sum()
    ahead, behind = np.empty_like(weight), np.empty_like(weight)
    message = into
    for at in range(steps):
        message = forward(message, at)
        message = message / message.sum(axis=1, keepdims=True)
        ahead[at] = message
    message = out_of
    for at in range(steps - 1, -1, -1):
        behind[at] = message
        carried = weight[at] * message
        message = np.where(begins[at][:, None], carried.sum(axis=1, keepdims=True), carried @ moves.T)
        message = message / message.sum(axis=1, keepdims=True)

    def flat(x):
        return x.swapaxes(0, 1).reshape(-1, labels)[:n]

    ahead, behind, weight = flat(ahead), flat(behind), flat(weight)
    both = ahead * behind
    return both / both.sum(axis=1, keepdims=True), ahead, behind * weight


@dataclass
class WordTagger:
    """Labels of words: feature weights per label, and scores of moving from one label to the next."""

    labels: list[str]
    weights: np.ndarray  # features x labels
    transitions: np.ndarray

    def __post_init__(self):
        self.known: dict[str, int] = {}
        self.table = np.empty((0, len(self.labels)))

    def word_scores(self, words: list[str]) -> np.ndarray:
        """One row of label scores per word; those of words met before are remembered while memory allows."""
        if len(self.known) > REMEMBERED_WORDS:
            self.__post_init__()
        new = [w for w in set(words) if w not in self.known]
        if new:
            features = [word_features(w) for w in new]
            starts = np.cumsum([0, *map(len, features[:-1])])
            rows = np.add.reduceat(self.weights[np.concatenate(features)], starts, axis=0)
            self.known.update(zip(new, range(len(self.table), len(self.table) + len(new)), strict=True))
            self.table = np.concatenate((self.table, rows))
        return self.table[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))]

    def tag(self, sequences: list[list[str]]) -> list[np.ndarray]:
        """Label probabilities of each word of each sequence."""
        words = [w for s in sequences for w in s]
        lengths = np.array([len(s) for s in sequences], np.int64)
        if not words:
            return [np.empty((0, len(self.labels))) for _ in sequences]
        ends = np.cumsum(lengths)
        first = np.zeros(len(words), bool)
        first[(ends - lengths)[lengths > 0]] = True
        chances, *_ = chain_marginals(self.word_scores(words), self.transitions, first)
        return np.split(chances, ends[:-1])


def fit_tagger(
    sequences: Iterable[tuple[list[str], list[str]]], passes: int = 2, least_steps: int = 60, penalty: float = 1e-6
) -> WordTagger:
    """Fit to (words, labels) sequences by gradient ascent on the conditional likelihood.

    Each step takes the next ``STEP_WORDS`` words or so, in the given order, until
    all were taken ``passes`` times and ``least_steps`` steps were made.
    """
    sequences = [s for s in sequences if s[0]]
    labels = sorted({x for _, own in sequences for x in own}) or ["und"]
    size = len(labels)
    tagger = WordTagger(labels, np.zeros((N_FEATURES, size)), np.zeros((size, size)))
    if not sequences or size == 1:
        return tagger
    number = {x: i for i, x in enumerate(labels)}
    truth = np.array([number[x] for _, own in sequences for x in own])
    vocabulary: dict[str, int] = {}
    word = np.array([vocabulary.setdefault(w, len(vocabulary)) for words, _ in sequences for w in words])
    features = [np.array(word_features(w)) for w in vocabulary]
    begins = np.cumsum([0, *(len(s[0]) for s in sequences)])
    cuts = np.unique(begins[np.searchsorted(begins, np.arange(0, len(word), STEP_WORDS))])
    batches = list(zip(cuts, [*cuts[1:], len(word)], strict=True))
    batches = [(a, b) for a, b in batches if a < b]
    theta = np.zeros((N_FEATURES + size, size))  # feature weights, then transitions
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    steps = max(least_steps, passes * len(batches))
    for step in range(1, steps + 1):
        a, b = batches[step % len(batches)]
        own = truth[a:b]
        first = np.zeros(b - a, bool)
        first[begins[np.searchsorted(begins, a) : np.searchsorted(begins, b)] - a] = True
        inner = np.flatnonzero(~first)
        known, at = np.unique(word[a:b], return_inverse=True)
        column = np.concatenate([features[w] for w in known])
        lengths = [len(features[w]) for w in known]
        by_word = np.add.reduceat(theta[column], np.cumsum([0, *lengths[:-1]]), axis=0)
        moves = theta[N_FEATURES:]
        chances, ahead, onward = chain_marginals(by_word[at], moves, first)
        pairs = ahead[inner - 1][:, :, None] * np.exp(moves) * onward[inner][:, None, :]
        expected = (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        seen = np.bincount(own[inner - 1] * size + own[inner], minlength=size * size).reshape(size, size)
        error = -chances
        error[np.arange(b - a), own] += 1
        gradient = np.empty_like(theta)
        for label in range(size):
            per_word = np.bincount(at, error[:, label], minlength=len(known))
            gradient[:N_FEATURES, label] = np.bincount(column, np.repeat(per_word, lengths), minlength=N_FEATURES)
        gradient[N_FEATURES:] = seen - expected
        gradient = gradient / (b - a) - penalty * theta
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient**2 - square)
        theta += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    tagger.weights, tagger.transitions = theta[:N_FEATURES], theta[N_FEATURES:]
    return tagger
