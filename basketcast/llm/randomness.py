"""Statistical tests for whether a token was drawn at random from an encoding's alphabet.

Secret keys are random, while words, names and serial numbers are not. Every test returns a p-value
under the null hypothesis of independent, uniform draws, using distributions valid for short tokens.
"""

from __future__ import annotations

import math
import operator
from collections import Counter
from collections.abc import Sequence
from functools import lru_cache
from string import ascii_lowercase, ascii_uppercase, digits

# Alphabets of common encodings, smallest first. Each is split into character classes, ordered by
# digit value.
ENCODINGS = {
    "decimal": (digits[:5], digits[5:]),
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": (ascii_uppercase, "234567"),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (ascii_uppercase, ascii_lowercase, digits + "+/"),
    "base64url": (ascii_uppercase, ascii_lowercase, digits + "-_"),
}

_CHAR_VALUES = {
    name: {char: value for value, char in enumerate("".join(char_classes))}
    for name, char_classes in ENCODINGS.items()
}
_CHAR_CLASSES = {
    name: {
        char: class_id for class_id, chars in enumerate(char_classes) for char in chars
    }
    for name, char_classes in ENCODINGS.items()
}
_MIN_P_VALUE = 1e-300


def infer_encoding(token: str) -> str | None:
    """Return the encoding with the smallest alphabet that covers the token, or ``None``."""
    chars = set(token)
    return next(
        (name for name, values in _CHAR_VALUES.items() if chars <= values.keys()), None
    )


def combined_p_value(token: str, encoding: str) -> float:
    """Combine all tests with Fisher's method; a small p-value indicates a non-random token."""
    values = list(map(_CHAR_VALUES[encoding].get, token))
    class_ids = list(map(_CHAR_CLASSES[encoding].get, token))
    alphabet_size = len(_CHAR_VALUES[encoding])
    p_values = (
        alphabet_uniformity_test(values, alphabet_size),
        char_class_uniformity_test(
            class_ids, [len(chars) / alphabet_size for chars in ENCODINGS[encoding]]
        ),
        runs_test(class_ids),
        serial_correlation_test(values),
    )
    statistic = -2 * sum(math.log(max(p, _MIN_P_VALUE)) for p in p_values)
    return chi_squared_tail(statistic, 2 * len(p_values))


def alphabet_uniformity_test(values: Sequence[int], alphabet_size: int) -> float:
    """Run Pearson's chi-squared test that all characters in the alphabet are equally likely.

    With few observations per character, the statistic is more skewed than its asymptotic
    distribution. It is therefore compared with a shifted chi-squared distribution that matches its
    first three exact moments (Haldane, 1937).
    """
    n, dof = len(values), alphabet_size - 1
    statistic = (
        alphabet_size / n * sum(count * count for count in Counter(values).values()) - n
    )
    variance = 2 * dof * (n - 1) / n
    third_moment = 4 * dof * (n - 1) * (2 * n + alphabet_size - 6) / n**2
    scale = third_moment / (4 * variance)
    fitted_dof = variance / (2 * scale**2)
    return chi_squared_tail((statistic - dof) / scale + fitted_dof, fitted_dof)


def char_class_uniformity_test(
    class_ids: Sequence[int], class_probs: Sequence[float]
) -> float:
    """Run a chi-squared test on character class counts, which detects e.g. a lack of digits."""
    expected = [prob * len(class_ids) for prob in class_probs]
    statistic = sum(
        (class_ids.count(i) - mean) ** 2 / mean for i, mean in enumerate(expected)
    )
    return chi_squared_tail(statistic, len(class_probs) - 1)


def runs_test(class_ids: Sequence[int]) -> float:
    """Run the two-sided Wald-Wolfowitz runs test on a sequence of character classes."""
    n = len(class_ids)
    counts = Counter(class_ids).values()
    squares = sum(count**2 for count in counts)
    cubes = sum(count**3 for count in counts)
    num_runs = 1 + sum(map(operator.ne, class_ids, class_ids[1:]))
    variance = (squares * (squares + n * (n + 1)) - 2 * n * cubes - n**3) / (
        n * n * (n - 1)
    )
    return _two_sided_p_value(num_runs - (n + 1 - squares / n), variance)


def serial_correlation_test(values: Sequence[int]) -> float:
    """Run a two-sided test of circular lag-1 autocorrelation under the permutation null."""
    n, mean = len(values), sum(values) / len(values)
    centred = [value - mean for value in values]
    s2, s4 = (sum(value**power for value in centred) for power in (2, 4))
    statistic = sum(map(operator.mul, centred, centred[1:] + centred[:1]))
    expected = -s2 / (n - 1)
    variance = (s2**2 - s4 + (s2**2 - 2 * s4) / (n - 2)) / (n - 1) - expected**2
    return _two_sided_p_value(statistic - expected, variance)


@lru_cache(maxsize=2**14)
def chi_squared_tail(statistic: float, freedom: float) -> float:
    """Return the chi-squared upper-tail probability, valid for up to 100 degrees of freedom."""
    shape, x = freedom / 2, statistic / 2
    if x <= 0:
        return 1.0
    if x > 3 * shape + 40:
        return 0.0
    term = math.exp(shape * math.log(x) - x - math.lgamma(shape + 1))
    cdf = 0.0
    while shape < x or term > 1e-17:
        cdf += term
        shape += 1
        term *= x / shape
    return max(1 - cdf, 0.0)


def _two_sided_p_value(deviation: float, variance: float) -> float:
    """Return the two-sided normal p-value, or a neutral 0.5 if the variance is near zero."""
    return (
        math.erfc(abs(deviation) / math.sqrt(2 * variance)) if variance > 1e-6 else 0.5
    )
