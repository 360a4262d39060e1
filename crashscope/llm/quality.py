"""Quality by weak supervision: rules vote on each document, a model weighs the votes.

Each rule looks at a few measures of the whole text and votes good (1), bad (-1)
or abstains (0). No rule decides alone. Expectation-maximisation estimates, from
the votes of all documents and without labels, how frequently each rule is right on
good and on bad documents; a document's posterior probability of being good
follows from its votes and these accuracies.

The model needs only how many documents share each combination of votes. That
table has at most 3 ** (number of rules) rows, whatever the size of the corpus,
and is all that reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashscope.llm.texts import WHITE_SPACE, as_bytes, window_hashes, word_hashes

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
_CONTINUATION = bytes(range(0x80, 0xC0))

#: Very common words of English, German, French and Spanish.
FUNCTION_WORDS = frozenset(
    "the of and to in is that for was with der die und das von den ist mit zu nicht "
    "le la les de des et en un une que el los las y por para con del se".encode().split()
)

MEASURES = {
    "n_words": "words of the text",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words inside an 8-word window found twice or more in the text",
    "n_lines": "lines with a word",
    "n_function_words": "very common words of four languages",
    "n_upper": "letters A-Z",
    "n_marks": "exclamation and question marks",
    "n_stutter": "words equal to the word before",
}


def measure_text(data: bytes | None) -> tuple[int, ...]:
    """The measures of one text, in the order of MEASURES; a null text counts as empty."""
    data = data or b""
    words = data.split()
    lines = [x for x in data.split(b"\n") if x.strip()]
    hashes = word_hashes(words)
    return (
        len(words),
        len(data.translate(None, WHITE_SPACE + _CONTINUATION)),
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(hashes),
        len(lines),
        sum(map(FUNCTION_WORDS.__contains__, words)),
        len(data) - len(data.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
        data.count(b"!") + data.count(b"?"),
        int(np.count_nonzero(hashes[1:] == hashes[:-1])),
    )


def repeated_words(hashes: np.ndarray, size: int = REPEAT_WINDOW) -> int:
    """How many words lie in a window of size words that the text holds twice or more."""
    windows = window_hashes(hashes, size)
    order = np.argsort(windows)
    equal = windows[order[1:]] == windows[order[:-1]]
    if not equal.any():
        return 0
    repeated = np.zeros(len(windows), bool)
    repeated[order[1:][equal]] = True
    repeated[order[:-1][equal]] = True
    steps = np.zeros(len(hashes) + 1, np.int64)
    steps[: len(windows)] += repeated
    steps[size : size + len(windows)] -= repeated
    return int(np.count_nonzero(np.cumsum(steps)))


def text_measures(text: str) -> Column:
    """A struct of all MEASURES for a text column."""

    @F.arrow_udf(", ".join(f"{name} long" for name in MEASURES))
    def measures(texts: pa.Array) -> pa.Array:
        rows = [measure_text(x.as_py()) for x in texts]
        columns = np.array(rows, np.int64).reshape(-1, len(MEASURES)).T
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=list(MEASURES))

    return measures(as_bytes(text))


@dataclass(frozen=True)
class Rule:
    """Votes bad where bad holds, else good where good holds, else abstains; both read the struct of measures."""

    name: str
    bad: Callable[[Column], Column]
    good: Callable[[Column], Column]

    def vote(self, measures: Column) -> Column:
        return F.when(self.bad(measures), -1).when(self.good(measures), 1).otherwise(0)


def _never(m: Column) -> Column:
    return F.lit(False)


RULES = (
    Rule("word_length", bad=lambda m: (m.word_chars > 14 * m.n_words) | (2 * m.word_chars < 5 * m.n_words), good=_never),
    Rule("symbols", bad=lambda m: 10 * m.n_symbols > m.n_words, good=_never),
    Rule("marks", bad=lambda m: 5 * m.n_marks > m.n_words, good=_never),
    Rule("capitals", bad=lambda m: 3 * m.n_upper > m.word_chars, good=_never),
    Rule("stutter", bad=lambda m: 10 * m.n_stutter > m.n_words, good=_never),
    Rule("repeated_lines", bad=lambda m: 2 * m.n_dup_lines > m.n_lines, good=_never),
    Rule("repeated_windows", bad=lambda m: 10 * m.n_repeat_words > 3 * m.n_words, good=_never),
    # Text without these words may be in any other language, so this rule has no bad vote.
    Rule("function_words", bad=_never, good=lambda m: (10 * m.n_function_words >= m.n_words) & (m.n_words > 0)),
)


@dataclass(frozen=True)
class VoteModel:
    """Log-odds of a good document: a start value plus one weight per rule for its bad vote, abstention and good vote."""

    start: float
    weights: np.ndarray  # rules x 3

    def log_odds(self, votes: np.ndarray) -> np.ndarray:
        return self.start + sum(w[votes[:, i] + 1] for i, w in enumerate(self.weights))

    def probability(self, votes: Sequence[Column]) -> Column:
        odds = F.lit(self.start)
        for vote, (bad, none, good) in zip(votes, self.weights.tolist()):
            odds += F.when(vote < 0, bad).when(vote > 0, good).otherwise(none)
        return 1 / (1 + F.exp(-odds))


#: Shares of good and of bad documents that a rule votes bad on, abstains on and votes good on, before any vote is seen.
FIRST_GUESS = np.array([[0.002, 0.398, 0.6], [0.2, 0.6, 0.2]])

#: A bad vote lowers the log-odds by this much at least: rules speak up only on texts that look broken.
LEAST_DOUBT = -1.5

#: Each rule's limit is set so that no more than this share of good documents breaks it.
MOST_FALSE_VOTES = 0.01


def fit_votes(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> VoteModel:
    """Expectation-maximisation over vote combinations (rows of -1, 0, 1) and their counts.

    Alternately gives every combination a probability of being good and counts
    how each rule votes on good and on bad documents. FIRST_GUESS keeps the
    weight of 20 documents, so a corpus without a single bad document is not
    split in two, and MOST_FALSE_VOTES keeps a kind of bad document that only one rule
    sees from passing for good. A bad vote always counts against a document by
    LEAST_DOUBT or more; a good vote and an abstention never do.
    """
    cast = np.stack([votes == v for v in (-1, 0, 1)], axis=2).astype(float)  # combinations x rules x 3
    used = cast.any(axis=0)
    guess = FIRST_GUESS[:, None, :] * used
    guess = guess / np.maximum(guess.sum(axis=2, keepdims=True), 1e-9)
    share, seen, last = 0.8, guess, None
    for _ in range(rounds):
        with np.errstate(divide="ignore", invalid="ignore"):
            weights = np.where(used, np.log(seen[0]) - np.log(seen[1]), 0.0)
        weights[:, 0] = np.minimum(weights[:, 0], LEAST_DOUBT)
        weights[:, 2] = np.maximum(weights[:, 2], 0)
        model = VoteModel(float(np.log(share / (1 - share))), weights)
        good = counts / (1 + np.exp(-model.log_odds(votes)))
        if last is not None and np.allclose(good, last, atol=1e-6 * counts.sum()):
            break
        last, both = good, np.stack([good, counts - good])
        seen = np.einsum("cn,nrv->crv", both, cast) + 20 * guess
        seen = seen / np.maximum(seen.sum(axis=2, keepdims=True), 1e-9)
        seen[0, :, 0] = np.minimum(seen[0, :, 0], MOST_FALSE_VOTES)
        share = (good.sum() + 16) / (counts.sum() + 20)
    # Abstentions help to tell the two kinds apart above, but no document is bad for want of votes.
    model.weights[:, 1] = np.maximum(model.weights[:, 1], 0)
    return model


def judge_quality(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """Every document with a struct ``quality``: its measures, votes, p_good and verdict.

    All rows and other columns stay; a column already named quality is replaced. The
    verdict is true where p_good is at least a half. Null and empty texts have
    zero in all measures. The text is measured twice, once to fit the model and
    once for the result, which costs less than storing every text again.
    """
    measured = docs.withColumn("quality", text_measures(text))
    m = F.col("quality")
    votes = [r.vote(m).alias(r.name) for r in rules]
    found = measured.select(*votes).groupBy(*(r.name for r in rules)).count().collect()
    table = np.array([tuple(r) for r in found], np.int64).reshape(-1, len(rules) + 1)
    model = fit_votes(table[:, :-1], table[:, -1])
    judged = measured.withColumn("quality", m.withField("votes", F.struct(*votes)))
    p_good = model.probability([F.col("quality.votes")[r.name] for r in rules])
    judged = judged.withColumn("quality", m.withField("p_good", p_good))
    return judged.withColumn("quality", m.withField("verdict", m.p_good >= 0.5))


def hard_failure(m: Column) -> Column:
    """True for texts that no vote can save: under 20 words, or over 30% of them in repeated windows."""
    return (m.n_words < 20) | (100 * m.n_repeat_words > 30 * m.n_words)
