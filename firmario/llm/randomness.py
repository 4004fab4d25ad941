"""Statistical tests, as Spark expressions, of whether a token was drawn at random from its encoding's alphabet."""

from __future__ import annotations

import re
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Alphabets used to encode keys, smallest first, each in its encoding's symbol order.
ENCODINGS = {
    "hex": string.digits + "abcdef",
    "upper_hex": string.digits + "ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "base36": string.digits + string.ascii_lowercase,
    "upper_base36": string.digits + string.ascii_uppercase,
    "base62": string.ascii_uppercase + string.ascii_lowercase + string.digits,
    "base64": string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/",
    "url_base64": string.ascii_uppercase
    + string.ascii_lowercase
    + string.digits
    + "-_",
}
_CHARACTER_CLASSES = ["[0-9]", "[A-Z]", "[^0-9A-Z]"]
# Scale and polynomial coefficients of the normal tail approximation (Abramowitz and Stegun, formula 26.2.17).
_TAIL_SCALE = 0.2316419
_TAIL_COEFFICIENTS = [0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), body)[0]


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _pairwise(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    return F.zip_with(
        F.slice(values, 1, F.size(values) - 1),
        F.slice(values, 2, F.size(values) - 1),
        combine,
    )


def normal_tail(z_score: Column) -> Column:
    """Approximate the standard normal survival function, ``P(Z > z_score)``."""

    def survival_function(z: Column) -> Column:
        t = 1 / (1 + _TAIL_SCALE * F.abs(z))
        polynomial = sum(
            coefficient * F.pow(t, power)
            for power, coefficient in enumerate(_TAIL_COEFFICIENTS, 1)
        )
        return F.abs(
            (z < 0).cast("double") - polynomial * F.exp(-z * z / 2) / F.sqrt(2 * F.pi())
        )

    return let(z_score, survival_function)


def infer_encoding(token: Column) -> Column:
    """Return the name of the smallest alphabet containing all of the token's characters, or null if none does."""
    candidates = [
        F.when(token.rlike(f"^[{re.escape(alphabet)}]+$"), name)
        for name, alphabet in ENCODINGS.items()
    ]
    return F.coalesce(*candidates)


def symbol_uniformity_p_value(token: Column, alphabet: Column) -> Column:
    """Return the p-value of a chi-squared test that all symbols are equally frequent.

    Short tokens have low expected counts per symbol, so the statistic is compared to a chi-squared distribution
    matched to its exact mean, variance and skewness, using the Wilson-Hilferty normal approximation.
    """
    n = F.length(token).cast("double")
    k = F.length(alphabet).cast("double")
    squared_counts = F.transform(
        F.split(alphabet, ""),
        lambda symbol: F.pow(n - F.length(F.replace(token, symbol)), 2),
    )
    variance = 2 * (k - 1) * (n - 1) / n
    third_moment = 4 * (k - 1) * (n - 1) * (2 * n + k - 6) / (n * n)
    standardized = (k / n * _total(squared_counts) - n - (k - 1)) / F.sqrt(variance)

    def to_z_score(dof: Column) -> Column:
        return (
            F.cbrt(1 + standardized * F.sqrt(2 / dof)) - 1 + 2 / (9 * dof)
        ) * F.sqrt(9 * dof / 2)

    return normal_tail(let(8 * F.pow(variance, 3) / F.pow(third_moment, 2), to_z_score))


def class_uniformity_p_value(token: Column, alphabet: Column) -> Column:
    """Return the chi-squared goodness-of-fit p-value for the counts of digits, uppercase and other characters."""
    terms, has_all_classes = [], F.lit(True)
    for char_class in _CHARACTER_CLASSES:
        expected = (
            F.regexp_count(alphabet, F.lit(char_class))
            / F.length(alphabet)
            * F.length(token)
        )
        observed = F.length(token) - F.length(F.regexp_replace(token, char_class, ""))
        terms.append(
            F.coalesce(
                F.try_divide(F.pow(observed - expected, 2), expected), F.lit(0.0)
            )
        )
        has_all_classes &= alphabet.rlike(char_class)

    def survival_function(statistic: Column) -> Column:
        return F.when(has_all_classes, F.exp(-statistic / 2)).otherwise(
            2 * normal_tail(F.sqrt(statistic))
        )

    return let(sum(terms), survival_function)


def standard_scores(token: Column, alphabet: Column) -> Column:
    """Standardize each character's alphabet position so that random characters have mean 0 and variance 1."""
    k = F.length(alphabet)
    mean = (k + 1) / 2
    stddev = F.sqrt((k * k - 1) / 12)
    return F.transform(
        F.split(token, ""), lambda symbol: (F.instr(alphabet, symbol) - mean) / stddev
    )


def _two_sided_p_value(terms: Column) -> Column:
    """Return the two-sided p-value for a sum of uncorrelated terms, each with mean 0 and variance 1."""
    return let(
        terms,
        lambda values: 2 * normal_tail(F.abs(_total(values)) / F.sqrt(F.size(values))),
    )


def runs_test(scores: Column) -> Column:
    """Return the p-value for the number of runs in the lower and upper halves of the alphabet."""
    return _two_sided_p_value(
        _pairwise(scores, lambda left, right: F.signum(left * right))
    )


def serial_correlation(scores: Column) -> Column:
    """Return the p-value for the lag-1 autocorrelation of the character scores."""
    return _two_sided_p_value(_pairwise(scores, lambda left, right: left * right))


def randomness_p_value(token: Column, encoding: Column) -> Column:
    """Combine the four tests' p-values with the Simes method. A small value indicates a non-random token."""

    def run_all_tests(alphabet: Column) -> Column:
        order_p_values = let(
            standard_scores(token, alphabet),
            lambda s: F.array(runs_test(s), serial_correlation(s)),
        )
        return F.concat(
            F.array(
                symbol_uniformity_p_value(token, alphabet),
                class_uniformity_p_value(token, alphabet),
            ),
            order_p_values,
        )

    def combine_p_values(p_values: Column) -> Column:
        return F.array_min(
            F.transform(
                F.sort_array(p_values), lambda p, i: p * F.size(p_values) / (i + 1)
            )
        )

    alphabets = F.create_map(
        *[F.lit(item) for pair in ENCODINGS.items() for item in pair]
    )
    return let(let(alphabets[encoding], run_all_tests), combine_p_values)
