"""Document-level quality rules and host-level blocking.

If most of a host's pages fail a rule, its other pages are rejected too. Most hosts have few pages,
so each failure rate is shrunk towards a beta prior fitted to all hosts: 2 failures out of 2 is weak
evidence, while 200 out of 300 is strong. Everything here runs in the JVM.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tranchebook.llm.columns import let, text_or_empty
from tranchebook.llm.frames import unpack_row, pack_row
from tranchebook.operators.joins import lookup
from tranchebook.scratch import stage

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_WINDOW_WORDS = 5

# Bounds on the prior's effective sample size in documents, regardless of how similar hosts are.
_PRIOR_STRENGTH = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds, and the smoothed failure rate above which a host is blocked."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 50
    max_host_failure_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        """Return each rule's failure condition over the :func:`compute_text_signals` fields."""
        n_words = F.col("n_words")
        n_lines = F.col("n_lines")
        return {
            "too_short": n_words < self.min_words,
            "repeated_words": 100 * F.col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "many_symbols": 100 * F.col("n_symbols")
            > self.max_symbol_percent * n_words,
            "repeated_lines": 100 * F.col("n_dup_lines")
            > self.max_dup_line_percent * n_lines,
        }


def evaluate_document_quality(
    docs: DataFrame, host: str, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, signals, failed rules, host verdict and ``kept`` flag.

    ``host`` names a column of URLs or plain host names. ``base_failed`` flags text that is too
    short or repetitive. A row is kept if it passes every rule and its host is not blocked.

    Null text is treated as empty, so it is too short. Rows without a host are evaluated on their
    text alone. Duplicate rows are all returned and all counted. Other columns are ignored.
    """
    checked = stage(_apply_quality_rules(docs, F.col("doc_id"), host, rules))
    hosts = _compute_host_verdicts(checked, rules).select(
        "host", "host_failure_rate", "host_blocked"
    )
    is_blocked = F.coalesce("host_blocked", F.lit(False))
    failed_rules = F.concat_ws(
        ",", *[F.when(F.col(rule), rule) for rule in rules.failures()]
    )
    return lookup(checked, hosts, ["host"]).select(
        "doc_id",
        *SIGNALS,
        (F.col("too_short") | F.col("repeated_words")).alias("base_failed"),
        (~F.col("failed") & ~is_blocked).alias("kept"),
        failed_rules.alias("failed_rules"),
        "host",
        "host_failure_rate",
        is_blocked.alias("host_blocked"),
    )


def filter_by_quality(
    docs: DataFrame, host: str, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows kept by :func:`evaluate_document_quality`, with all columns unchanged."""
    checked = stage(_apply_quality_rules(docs, pack_row(), host, rules))
    blocked_hosts = stage(
        _compute_host_verdicts(checked, rules).filter("host_blocked").select("host")
    )
    return unpack_row(
        lookup(checked.filter(~F.col("failed")), blocked_hosts, ["host"], "left_anti")
    )


def build_host_report(
    docs: DataFrame, host: str, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each host's document count, failures by rule, smoothed failure rate and verdict."""
    return _compute_host_verdicts(
        _apply_quality_rules(docs, F.col("doc_id"), host, rules), rules
    )


def extract_domain(address: Column) -> Column:
    """Extract the lowercase host, without ``www.``, from a URL or plain name; null if blank."""
    address = F.lower(F.trim(address.cast("string")))
    after_scheme = F.regexp_replace(
        address, r"^([a-z][a-z0-9+.-]*+://([^/@]*+@)?)?(www\.)?", ""
    )
    return F.nullif(F.regexp_extract(after_scheme, "^[^/:?#]*", 0), F.lit(""))


def compute_text_signals(text: Column) -> Column:
    """Return a struct of the ``SIGNALS`` plus ``n_lines``, the number of non-blank lines."""

    def build_signals(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": let(
                _build_word_ngrams(words), _count_words_in_repeated_ngrams
            ),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    all_words = F.regexp_extract_all(text, F.lit(_WORD), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
    return let(
        all_words,
        lambda words: let(all_lines, lambda lines: build_signals(words, lines)),
    )


def _build_word_ngrams(words: Column) -> Column:
    """Return all word 5-grams as space-joined strings."""
    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - _WINDOW_WORDS + 1, F.lit(0))
    )
    offsets = range(1, _WINDOW_WORDS)
    return F.transform(
        first_words,
        lambda word, i: F.concat_ws(
            " ", word, *[words[i + offset] for offset in offsets]
        ),
    )


def _count_words_in_repeated_ngrams(windows: Column) -> Column:
    """Count the words covered by a repeated n-gram. Sorting makes duplicate n-grams adjacent."""

    def find_duplicate_positions(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_ngram, next_ngram = [
                F.get(sorted_ngrams, i + offset)["window"] for offset in (-1, 1)
            ]
            return (entry["window"] == prev_ngram) | (entry["window"] == next_ngram)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["place"])

    def count_covered_words(positions: Column) -> Column:
        gaps = F.transform(
            positions, lambda position, i: position - F.get(positions, i - 1)
        )
        width = F.lit(_WINDOW_WORDS)
        return F.aggregate(
            gaps, F.lit(0), lambda total, gap: total + F.least(gap, width)
        )

    positions = F.sequence(F.lit(1), F.size(windows))
    sorted_ngrams = F.sort_array(
        F.arrays_zip(windows.alias("window"), positions.alias("place"))
    )
    all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_distinct, 0).otherwise(
        let(let(sorted_ngrams, find_duplicate_positions), count_covered_words)
    )


def _apply_quality_rules(
    docs: DataFrame, passthrough: Column, host: str, rules: QualityRules
) -> DataFrame:
    """Return the ``passthrough`` column with each row's host, signals and rule failure flags."""
    signals = F.inline(F.array(compute_text_signals(text_or_empty("text"))))
    failures = rules.failures()
    with_signals = docs.select(
        passthrough, extract_domain(F.col(host)).alias("host"), signals
    )
    return with_signals.withColumns(
        {**failures, "failed": reduce(operator.or_, failures.values())}
    )


def _compute_host_verdicts(checked: DataFrame, rules: QualityRules) -> DataFrame:
    counts = [
        F.count_if(flag).alias(f"n_{flag}") for flag in ("failed", *rules.failures())
    ]
    hosts = stage(
        checked.dropna(subset="host")
        .groupBy("host")
        .agg(F.count("*").alias("n_docs"), *counts)
    )
    alpha, beta = _fit_beta_prior(hosts)
    smoothed_rate = (F.col("n_failed") + alpha) / (F.col("n_docs") + alpha + beta)
    return hosts.withColumns(
        {
            "host_failure_rate": smoothed_rate,
            "host_blocked": smoothed_rate > rules.max_host_failure_rate,
        }
    )


def _fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to host failure rates by the method of moments, weighting hosts equally.

    Part of the observed variance is binomial noise; only the remainder is attributed to the prior.
    """
    rate = F.col("n_failed") / F.col("n_docs")
    moments = hosts.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("n_docs"))
    ).first()
    mean, variance, noise_fraction = [moment or 0.0 for moment in moments]
    max_variance = mean * (1 - mean)
    excess_variance = variance - max_variance * noise_fraction
    min_strength, max_strength = _PRIOR_STRENGTH
    strength = (
        (max_variance - variance) / excess_variance
        if excess_variance > 0
        else max_strength
    )
    strength = min(max(strength, min_strength), max_strength)
    return mean * strength, (1 - mean) * strength
