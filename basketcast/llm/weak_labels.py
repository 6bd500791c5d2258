"""Weak supervision for text quality: heuristic labellers and a model of their accuracy.

The labellers overlap and each has gaps in coverage. Expectation-maximisation estimates their
accuracies from their agreement alone (Dawid and Skene, "Maximum Likelihood Estimation of Observer
Error-Rates Using the EM Algorithm", 1979). The fitted model converts a text's votes into the
probability that it is good.
"""

from __future__ import annotations

import operator
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from string import ascii_lowercase, ascii_uppercase, digits, whitespace

import numpy as np

GOOD, ABSTAIN, BAD = 1, 0, -1

# Character classes used in word shapes. Any other ASCII byte is a symbol, "#". Non-ASCII bytes count
# as lowercase letters to avoid penalising any language.
_CHAR_CLASSES = {
    "a": ascii_lowercase + "".join(map(chr, range(128, 256))),
    "A": ascii_uppercase,
    "0": digits,
    " ": whitespace,
    ".": ".,;:?'\"()-",
    "!": "!",
}
_CHAR_CLASS_BY_CODE = {
    ord(char): ord(char_class)
    for char_class, chars in _CHAR_CLASSES.items()
    for char in chars
}
_CHAR_CLASS_BY_BYTE = bytes(
    _CHAR_CLASS_BY_CODE.get(byte, ord("#")) for byte in range(256)
)
_PLAIN_SHAPES = {b"a", b"Aa", b"A", b"0", b"a.a", b"Aa.a"}
_ALL_BYTES = bytes(range(256))
_MIN_BYTES = 100
_FEW_BYTES = 4
_LONGEST_WORD = 100

# The priors assume that a labeller rarely flags a good text and often misses a bad one. They are
# weighted as _PRIOR_PSEUDOCOUNT texts, and determine which latent class is the good one.
_PRIOR_ACCURACY_ON_GOOD = 0.99
_PRIOR_ACCURACY_ON_BAD = 0.4
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_PSEUDOCOUNT = 20


class Text:
    """A UTF-8 text with the derived representations shared by labellers and features."""

    def __init__(self, content: bytes):
        self._content = content
        self.words = content.lower().split()
        self.kinds = content.translate(_CHAR_CLASS_BY_BYTE)

    @cached_property
    def shapes(self) -> list[bytes]:
        """Word shapes, with runs of the same character class collapsed: "Hello," is ``Aa.``."""
        char_classes = np.frombuffer(b" " + self.kinds, np.uint8)
        return char_classes[1:][char_classes[1:] != char_classes[:-1]].tobytes().split()

    @cached_property
    def _shape_counts(self) -> Counter[bytes]:
        return Counter(self.shapes)

    @cached_property
    def character_signs(self) -> tuple[float, float, float]:
        """Character-level signals of low quality, each from 0 to 1, and all 0 for a short text.

        They are the fraction of digits, the fraction of bytes in overlong ASCII words (which
        excludes scripts written without spaces), and whether there are very few distinct bytes.
        """
        n_bytes = len(self.kinds)
        if n_bytes < _MIN_BYTES:
            return 0.0, 0.0, 0.0
        overlong_words = [
            word for word in self.words if len(word) > _LONGEST_WORD and word.isascii()
        ]
        has_few_distinct_bytes = (
            len(_ALL_BYTES.translate(None, self._content)) >= 256 - _FEW_BYTES
        )
        return (
            self.kinds.count(b"0") / n_bytes,
            sum(map(len, overlong_words)) / n_bytes,
            float(has_few_distinct_bytes),
        )

    def words_shaped(self, predicate: Callable[[bytes], bool]) -> int:
        """Count the words whose shape satisfies ``predicate``."""
        return sum(
            count for shape, count in self._shape_counts.items() if predicate(shape)
        )


@dataclass(frozen=True)
class Labeller:
    """Votes on the per-word rate of a low-quality signal, abstaining between the two thresholds."""

    name: str
    signs: Callable[[Text], int]
    good_up_to: float
    bad_from: float
    min_words: int

    def vote(self, text: Text) -> int:
        """Return ``GOOD``, ``BAD`` or ``ABSTAIN``."""
        if len(text.words) < self.min_words:
            return ABSTAIN
        rate = self.signs(text) / len(text.words)
        return (
            BAD
            if rate >= self.bad_from
            else GOOD if rate <= self.good_up_to else ABSTAIN
        )


@dataclass(frozen=True)
class CharacterLabeller:
    """Votes ``BAD`` if the selected ``character_signs`` signal is at least 0.5, else abstains."""

    name: str
    sign: int

    def vote(self, text: Text) -> int:
        """Return ``BAD`` or ``ABSTAIN``."""
        return BAD if text.character_signs[self.sign] >= 0.5 else ABSTAIN


def _count_words_with_symbols(text: Text) -> int:
    return text.words_shaped(lambda shape: b"#" in shape)


def _count_words_without_letters(text: Text) -> int:
    return text.words_shaped(lambda shape: not shape.strip(b"#.!0"))


def _count_irregular_words(text: Text) -> int:
    return text.words_shaped(lambda shape: shape.strip(b".") not in _PLAIN_SHAPES)


def _count_uppercase_words(text: Text) -> int:
    return text.words_shaped(lambda shape: b"A" in shape and b"a" not in shape)


def _count_repeated_punctuation(text: Text) -> int:
    return text.kinds.count(b"## ") + text.kinds.count(b"!! ")


def _count_unpunctuated_words(text: Text) -> int:
    return text.words_shaped(lambda shape: not shape.endswith(b"."))


def _count_consecutive_duplicates(text: Text) -> int:
    return sum(map(operator.eq, text.words, text.words[1:]))


def _count_repeated_trigrams(text: Text) -> int:
    words = text.words
    return len(words) - 2 - len(set(zip(words, words[1:], words[2:], strict=False)))


def _max_word_frequency(text: Text) -> int:
    return max(Counter(text.words).values())


LABELLERS = (
    Labeller("words with symbols", _count_words_with_symbols, 0.05, 0.2, 6),
    Labeller("words without letters", _count_words_without_letters, 0.05, 0.2, 6),
    Labeller("oddly shaped words", _count_irregular_words, 0.1, 0.25, 6),
    Labeller("words in capitals", _count_uppercase_words, 0.1, 0.3, 6),
    Labeller("doubled marks", _count_repeated_punctuation, 0.02, 0.15, 3),
    Labeller("no punctuation", _count_unpunctuated_words, 0.95, 0.97, 50),
    Labeller("stuttered words", _count_consecutive_duplicates, 0.05, 0.3, 6),
    Labeller("repeated word triples", _count_repeated_trigrams, 0.2, 0.6, 10),
    Labeller("one dominant word", _max_word_frequency, 0.12, 0.25, 20),
    CharacterLabeller("mostly digits", 0),
    CharacterLabeller("unbroken ASCII", 1),
    CharacterLabeller("hardly any different characters", 2),
)


def votes_on(text: Text) -> list[int]:
    """Return each labeller's vote on ``text``, in ``LABELLERS`` order."""
    return [labeller.vote(text) for labeller in LABELLERS]


@dataclass(frozen=True)
class LabelModel:
    """A Dawid-Skene model: the class prior for good texts and each labeller's accuracy per class."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, max_iterations: int = 500
    ) -> LabelModel:
        """Fit the model by EM from the distinct vote patterns and the number of texts with each."""
        priors = (_PRIOR_ACCURACY_ON_GOOD, _PRIOR_ACCURACY_ON_BAD)
        model = cls(
            _PRIOR_GOOD_SHARE, *(np.full(votes.shape[1], prior) for prior in priors)
        )
        posterior = model.posterior(votes)
        for _ in range(max_iterations):
            good_weights = counts * posterior
            bad_weights = counts * (1 - posterior)
            model = cls(
                _smooth_rate(good_weights.sum(), counts.sum(), _PRIOR_GOOD_SHARE),
                _smooth_rate(
                    good_weights @ (votes == GOOD),
                    good_weights @ (votes != ABSTAIN),
                    priors[0],
                ),
                _smooth_rate(
                    bad_weights @ (votes == BAD),
                    bad_weights @ (votes != ABSTAIN),
                    priors[1],
                ),
            )
            prev_posterior = posterior
            posterior = model.posterior(votes)
            if np.allclose(posterior, prev_posterior, rtol=0, atol=1e-9):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the text is good for each row of votes."""
        good_log_ratio = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_log_ratio = np.log(self.accuracy_on_bad / (1 - self.accuracy_on_good))
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return logistic(
            prior_log_odds
            + (votes == GOOD) @ good_log_ratio
            - (votes == BAD) @ bad_log_ratio
        )


def logistic(log_odds: np.ndarray | float) -> np.ndarray | float:
    """Convert log odds to a probability."""
    return (1 + np.tanh(log_odds / 2)) / 2


def _smooth_rate(successes: np.ndarray, trials: np.ndarray, prior: float) -> np.ndarray:
    return (successes + _PRIOR_PSEUDOCOUNT * prior) / (trials + _PRIOR_PSEUDOCOUNT)
