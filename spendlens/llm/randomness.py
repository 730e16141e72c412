"""Statistical randomness tests for tokens, using only built-in Spark functions."""

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Common binary-to-text encodings and their character classes, ordered by increasing alphabet size.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": ("234567", ascii_uppercase),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (digits + "+/", ascii_uppercase, ascii_lowercase),
    "base64url": (digits + "-_", ascii_uppercase, ascii_lowercase),
}

P_VALUE_COLUMNS = ("p_classes", "p_symbols", "p_runs", "p_serial")


def with_randomness_tests(tokens_df: DataFrame) -> DataFrame:
    """Add each ``token``'s inferred ``encoding`` and p-values under the null hypothesis that it is uniformly random.

    The encoding is the one with the smallest alphabet covering the token; rows with no matching encoding
    are dropped. Uniformity is checked with a chi-squared test split into two independent parts: ``p_classes``
    for the distribution across character classes (digits, uppercase, lowercase) and ``p_symbols`` for the
    distribution within them. ``p_runs`` is a runs test on character classes, and ``p_serial`` tests lag-1
    serial correlation of character values. ``p_value`` combines all four using Fisher's method.
    """
    when_clauses = " ".join(
        f"WHEN token RLIKE '^[{''.join(classes).replace('-', '')}{'-' * ('-' in classes[0])}]+$' "
        f"THEN named_struct('name', '{name}', 'classes', array{classes})"
        for name, classes in ENCODINGS.items()
    )
    encodings_df = tokens_df.withColumn(
        "inferred",
        F.explode(F.array_compact(F.array(F.expr(f"CASE {when_clauses} END")))),
    )
    encodings_df = encodings_df.selectExpr(
        *tokens_df.columns,
        "inferred.name AS encoding",
        "inferred.classes AS classes",
        "array_join(inferred.classes, '') AS alphabet",
        "regexp_extract_all(token, '.', 0) AS characters",
    )
    # Use a generator so these are evaluated once; Spark may inline plain columns into the lambdas below.
    counts_df = encodings_df.selectExpr(
        *tokens_df.columns,
        "encoding",
        """inline(array(named_struct(
            'n', double(length(token)),
            'k', double(length(alphabet)),
            'shares', transform(classes, members -> length(members) / length(alphabet)),
            'in_class', transform(classes, members -> double(length(token) - length(translate(token, members, '')))),
            'in_symbol', transform(split(alphabet, ''), symbol -> length(token) - length(replace(token, symbol))),
            'class_at', transform(characters, c -> array_position(transform(classes, m -> contains(m, c)), true)),
            'value_at', transform(characters, c -> instr(alphabet, c) - (length(alphabet) + 1) / 2)
        )))""",
    )
    n = F.col("n")
    k = F.col("k")
    num_classes = F.size("shares")
    chi2_between = (
        _array_sum(
            F.zip_with("in_class", "shares", lambda count, prob: count**2 / (n * prob))
        )
        - n
    )
    chi2_total = (
        _array_sum(F.transform("in_symbol", lambda count: count**2)) * k / n - n
    )

    p_same_pair, p_same_triple = (
        _array_sum(F.transform("shares", lambda prob: prob**power)) for power in (2, 3)
    )
    transitions = _array_sum(
        _map_adjacent_pairs(
            "class_at", lambda left, right: (left != right).cast("double")
        )
    )
    transitions_variance = (n - 1) * p_same_pair * (1 - p_same_pair) + 2 * (n - 2) * (
        p_same_triple - p_same_pair**2
    )
    covariance = _array_sum(
        _map_adjacent_pairs("value_at", lambda left, right: left * right)
    )

    p_values_df = counts_df.select(
        *tokens_df.columns,
        "encoding",
        F.when(num_classes == 2, _two_sided_p_value(F.sqrt(F.abs(chi2_between))))
        .otherwise(F.exp(-chi2_between / 2))
        .alias("p_classes"),
        _chi_squared_sf(chi2_total - chi2_between, k - num_classes).alias("p_symbols"),
        _two_sided_p_value(
            (transitions - (n - 1) * (1 - p_same_pair)) / F.sqrt(transitions_variance)
        ).alias("p_runs"),
        _two_sided_p_value(covariance / ((k**2 - 1) / 12 * F.sqrt(n - 1))).alias(
            "p_serial"
        ),
    )
    p_values_df = p_values_df.withColumn(
        "surprise",
        -sum(
            F.log(F.greatest(column_name, F.lit(1e-100)))
            for column_name in P_VALUE_COLUMNS
        ),
    )
    neg_log_p_sum = F.col("surprise")
    p_value = F.exp(-neg_log_p_sum) * sum(
        neg_log_p_sum**power / math.factorial(power)
        for power in range(len(P_VALUE_COLUMNS))
    )
    return p_values_df.withColumn("p_value", p_value).drop("surprise")


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _map_adjacent_pairs(column_name: str, func) -> Column:
    return F.zip_with(
        F.slice(column_name, 1, F.size(column_name) - 1),
        F.slice(column_name, 2, F.size(column_name) - 1),
        func,
    )


def _normal_sf(z: Column) -> Column:
    """Compute the standard normal survival function using Page's logistic approximation."""
    return 1 / (1 + F.exp(1.5976 * z + 0.070566 * z**3))


def _two_sided_p_value(z: Column) -> Column:
    return 2 * _normal_sf(F.abs(z))


def _chi_squared_sf(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Compute the chi-squared survival function using the Wilson-Hilferty cube-root approximation."""
    variance = 2 / (9 * degrees_of_freedom)
    return _normal_sf(
        (F.cbrt(statistic / degrees_of_freedom) - 1 + variance) / F.sqrt(variance)
    )
