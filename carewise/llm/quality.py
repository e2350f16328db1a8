"""Judge documents by rules whose accuracies are estimated, not trusted.

Each rule looks at one measure of a text and votes good or bad, or abstains.
A document is one of few vote patterns, so the corpus is reduced to counts per
pattern, and expectation-maximisation over those counts estimates how often
each rule votes each way on good and on bad documents. The posterior
probability of being good then replaces a filter that all rules must pass.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carewise.llm.common import map_texts, written
from carewise.llm.decontamination import _FOLD

SYMBOLS = "#*$%&|<>"
_SPACES = " \t\n\x0b\x0c\r"

MEASURES = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long, letter_share double"

# Per rule: a measure, the range in which it speaks for the text, and the range outside which it speaks against it.
RULES = {
    "mean word length": ("word_chars / n_words", (3.5, 9.0), (2.5, 14.0)),
    "symbols per word": ("n_symbols / n_words", (0.0, 0.02), (0.0, 0.1)),
    "letters and digits": ("letter_share", (0.93, 1.0), (0.8, 1.0)),
    "repeated lines": ("n_dup_lines / greatest(n_lines, 1)", (0.0, 0.1), (0.0, 0.3)),
    "repeated phrases": ("n_repeat_words / n_words", (0.0, 0.2), (0.0, 0.4)),
    "words per line": ("n_words / greatest(n_lines, 1)", (6.0, 1e9), (2.0, 1e9)),
}
MIN_WORDS = 50

# What is assumed before any document is seen: the share of good documents, and how often a rule votes bad on good
# and on bad ones. The weights are in corpora: that rules seldom speak against good text is held firmly, so documents
# that only one rule objects to are not taken for that rule's errors.
PRIOR_GOOD, GOOD_WEIGHT = 0.9, 0.01
PRIOR_BAD_VOTE, VOTE_WEIGHT = (0.002, 0.3), (1.0, 0.01)


def measure(text: str | None) -> tuple[int, int, int, int, int, int, float | None]:
    """The columns of ``MEASURES`` for one text; all 0 for null or blank."""
    words = text.encode().split() if text else []
    if not words:
        return 0, 0, sum(map(text.count, SYMBOLS)) if text else 0, 0, 0, 0, None
    lines = [x for x in text.split("\n") if x.strip(_SPACES)]
    repeated = 0
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) < len(windows):
        counts, end = Counter(windows), 0
        for at, window in enumerate(windows):
            if counts[window] > 1:
                repeated += at + 3 - max(at, end)
                end = at + 3
    return (
        len(words),
        len(text) - sum(map(text.count, _SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated,
        len(b"".join(text.encode().translate(_FOLD).split())) / sum(map(len, words)),
    )


def vote(rule: str) -> Column:
    """1 for good, 0 for bad, null for an abstention."""
    value, good, bad = RULES[rule]
    value = F.expr(value)
    return F.when(value.between(*good), 1).when(~value.between(*bad), 0)


def posteriors(patterns: dict[tuple, int], tolerance: float = 1e-9) -> dict[tuple, float]:
    """Probability of good for every vote pattern, from the number of documents that show it."""
    total = sum(patterns.values()) or 1
    n_rules = len(next(iter(patterns), ()))
    share, rates = PRIOR_GOOD, [PRIOR_BAD_VOTE] * n_rules  # rates: of bad votes among votes, on good and on bad
    share_weight, vote_weights, before = GOOD_WEIGHT * total, [w * total for w in VOTE_WEIGHT], None
    while True:
        good = {}
        likelihood = 0.0
        for votes, n in patterns.items():
            odds = [math.log(share), math.log(1 - share)]
            for v, pair in zip(votes, rates, strict=True):
                if v is not None:
                    odds = [o + math.log(1 - r if v else r) for o, r in zip(odds, pair, strict=True)]
            top = max(odds)
            mass = [math.exp(o - top) for o in odds]
            good[votes] = mass[0] / sum(mass)
            likelihood += n * (top + math.log(sum(mass)))
        # The prior counts in the objective too, so that it rises with every step.
        likelihood += share_weight * (PRIOR_GOOD * math.log(share) + (1 - PRIOR_GOOD) * math.log(1 - share))
        for pair in rates:
            for r, p, weight in zip(pair, PRIOR_BAD_VOTE, vote_weights, strict=True):
                likelihood += weight * (p * math.log(r) + (1 - p) * math.log(1 - r))
        if before is not None and likelihood - before <= tolerance * abs(before):
            return good
        before = likelihood
        share = (sum(n * good[v] for v, n in patterns.items()) + share_weight * PRIOR_GOOD) / (total + share_weight)
        rates = [
            tuple(
                (sum(n * p(v) for v, n in patterns.items() if v[rule] == 0) + weight * prior)
                / (sum(n * p(v) for v, n in patterns.items() if v[rule] is not None) + weight)
                for p, prior, weight in zip((good.get, lambda v: 1 - good[v]), PRIOR_BAD_VOTE, vote_weights, strict=True)
            )
            for rule in range(n_rules)
        ]


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its measures, ``base_failed``, the probability ``good`` and the verdict ``kept``.

    ``base_failed`` marks texts under 50 words and those of which repeated
    three-word phrases make up over half; they are never kept and don't take
    part in the estimates. Null and blank texts have no words. ``good`` is null
    for texts without words. Other columns are not read.
    """
    rows = map_texts(docs, text_col, lambda: lambda t: list(zip(*map(measure, t), strict=True)) or [[]] * 7, MEASURES, (id_col,))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    votes = [f"__vote{i}" for i in range(len(RULES))]
    judged = written(
        rows.withColumn("base_failed", failed).withColumns(
            {v: F.when(F.col("n_words") > 0, vote(r)) for v, r in zip(votes, RULES, strict=True)}
        ),
        "quality-votes",
    )
    # At most three votes to the power of the number of rules.
    counted = judged.filter(~F.col("base_failed")).groupBy(*votes).count().collect()
    good = posteriors({tuple(r)[:-1]: r["count"] for r in counted})
    key = F.concat_ws(",", *(F.coalesce(F.col(v).cast("string"), F.lit("-")) for v in votes))
    table = {",".join("-" if v is None else str(v) for v in votes): p for votes, p in good.items()}
    pairs = [F.lit(x) for item in table.items() for x in item]
    score = F.element_at(F.create_map(*pairs), key) if pairs else F.lit(None).cast("double")
    return judged.withColumn("good", score).withColumn(
        "kept", ~F.col("base_failed") & (F.coalesce("good", F.lit(0.0)) >= 0.5)
    ).drop(*votes)
