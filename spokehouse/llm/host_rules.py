"""Host-level quality filtering, using only built-in DataFrame functions.

If many of a site's pages fail simple rules, even the pages that pass are rarely worth keeping. A
raw failure rate is unreliable for a host with few pages, so each rate is shrunk towards a beta
prior fitted to the corpus (empirical Bayes) before it is compared with the threshold.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.frames import (
    WORD_PATTERN,
    doc_id,
    bind_once,
    store,
    text_or_empty,
    split_words,
)
from spokehouse.operators.joins import join_dimension

SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 5

# Prior strength in documents, from that of a uniform prior up to that of a medium-sized host. The
# cap ensures a large low-quality host is rated on its own pages even when hosts vary little.
PRIOR_STRENGTH_BOUNDS = (2.0, 200.0)


@dataclass(frozen=True)
class RuleThresholds:
    """Thresholds for the quality rules.

    Failing a base rule (too few words or too many repeated words) rejects the document. Exceeding
    the symbol-to-word ratio or duplicate line ratio only counts towards its host's failure rate.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 30
    max_host_failure_rate: float = 0.5


def evaluate_documents(
    docs: DataFrame,
    host: Column | str = "source",
    thresholds: RuleThresholds = RuleThresholds(),
) -> DataFrame:
    """Return the text metrics, smoothed host failure rate and rule results for each row of `docs`.

    The columns are `doc_id`, `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`, `n_repeat_words`
    (see `compute_text_metrics`), `base_failed`, `kept`, `rule_failed`, `host`, `host_failure_rate`
    and `host_blocked`. A document is kept if it passes the base rules and its host is not blocked.

    Null or empty texts have no words and fail. Long texts are not truncated. Documents with a null
    host have no host rate and are filtered on the base rules only. Null ids pass through, duplicate
    rows are all counted, a rate equal to the threshold passes, and other columns are ignored.
    """
    return _apply_rules(docs, doc_id(), host, thresholds).select(
        F.col("carried").alias("doc_id"),
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *(
            "base_failed",
            "kept",
            "rule_failed",
            "host",
            "host_failure_rate",
            "host_blocked",
        ),
    )


def filter_by_rules(
    docs: DataFrame,
    host: Column | str = "source",
    thresholds: RuleThresholds = RuleThresholds(),
) -> DataFrame:
    """Return the rows that `evaluate_documents` keeps, with all input columns regardless of name."""
    return (
        _apply_rules(docs, F.struct("*"), host, thresholds)
        .filter("kept")
        .select("carried.*")
    )


def evaluate_hosts(rule_results: DataFrame, max_failure_rate: float) -> DataFrame:
    """Aggregate `rule_failed` by `host` into counts, a smoothed failure rate and a blocked flag."""
    host_counts = store(
        rule_results.filter(F.isnotnull("host"))
        .groupBy("host")
        .agg(
            F.count("*").alias("n_documents"),
            F.count_if("rule_failed").alias("n_failed"),
        )
    )
    mean, strength = fit_beta_prior(host_counts)
    rate = (F.col("n_failed") + mean * strength) / (F.col("n_documents") + strength)
    return host_counts.withColumns(
        {"host_failure_rate": rate, "host_blocked": rate > max_failure_rate}
    )


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Estimate the beta prior's mean and strength (alpha + beta) by the method of moments.

    Hosts are weighted equally so that one large host cannot dominate. Observed failure rates have
    variance `mean * (1 - mean) * (noise + (1 - noise) / (strength + 1))`, where `noise`, the mean
    reciprocal host size, accounts for sampling variance.
    """
    rate = F.col("n_failed") / F.col("n_documents")
    moments = host_counts.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("n_documents"))
    ).first()
    mean, variance, noise = (value or 0.0 for value in moments)
    min_strength, max_strength = PRIOR_STRENGTH_BOUNDS
    excess_variance = variance - mean * (1 - mean) * noise
    if excess_variance <= 0:
        return mean, max_strength
    return mean, min(
        max(mean * (1 - mean) * (1 - noise) / excess_variance - 1, min_strength),
        max_strength,
    )


def extract_host(url: Column | str) -> Column:
    """Return a URL's lowercase host without a leading `www.` or `m.`, or null if it has no host."""
    return F.regexp_replace(
        F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^(www|m)\.", ""
    )


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of counts computed over the full text.

    - `n_words` and `word_chars`: words and the code points they contain.
    - `n_symbols`: occurrences of the characters `#*$%&|<>`.
    - `n_lines` and `n_dup_lines`: non-blank lines and those that duplicate an earlier line.
    - `n_repeat_words`: words covered by any five-word window that occurs more than once.
    """

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return bind_once(
        split_words(text),
        lambda words: bind_once(
            non_blank_lines, lambda lines: build_metrics(words, lines)
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated windows, finding candidates by hash and then comparing them exactly."""
    n_windows = F.size(words) - (WINDOW_WORDS - 1)

    def hash_windows(word_hashes: Column) -> Column:
        shifted = (
            F.slice(word_hashes, shift + 1, n_windows) for shift in range(WINDOW_WORDS)
        )
        return reduce(
            partial(F.zip_with, f=lambda a, b: F.shiftleft(a, 1).bitwiseXOR(b)), shifted
        )

    def extract_window(sort_key: Column) -> Column:
        start = sort_key.bitwiseAND(0xFFFFFFFF).cast("int")
        text = F.concat_ws(
            " ", *(words[start + shift] for shift in range(WINDOW_WORDS))
        )
        positions = F.sequence(start, start + (WINDOW_WORDS - 1))
        return F.struct(text.alias("text"), positions.alias("places"))

    def count_covered_words(hashes: Column) -> Column:
        # Pack 32 bits of each window's hash and its start into one long to avoid sorting structs.
        sort_keys = F.transform(
            hashes, lambda window_hash, start: F.shiftleft(window_hash, 32) + start
        )
        candidates = F.transform(
            _filter_duplicates(sort_keys, lambda key: F.shiftright(key, 32)),
            extract_window,
        )
        duplicates = _filter_duplicates(candidates, lambda window: window["text"])
        n_words = F.size(F.array_distinct(F.flatten(duplicates["places"])))
        return F.when(F.size(F.array_distinct(hashes)) < n_windows, n_words).otherwise(
            0
        )

    window_hashes = bind_once(
        F.transform(words, lambda word: F.xxhash64(word)), hash_windows
    )
    return F.when(
        n_windows > 1, bind_once(window_hashes, count_covered_words)
    ).otherwise(0)


def _filter_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose `key` occurs more than once. Sorting must order the items by `key`."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: key(item).isin(
                key(F.get(sorted_items, i - 1)), key(F.get(sorted_items, i + 1))
            ),
        )

    return bind_once(F.sort_array(items), keep_adjacent_duplicates)


def _apply_rules(
    docs: DataFrame, passthrough: Column, host: Column | str, thresholds: RuleThresholds
) -> DataFrame:
    def exceeds_percent(count_col: str, percent: int, total_col: str) -> Column:
        return 100 * F.col(count_col) > percent * F.col(total_col)

    base_failed = (F.col("n_words") < thresholds.min_words) | exceeds_percent(
        "n_repeat_words", thresholds.max_repeat_percent, "n_words"
    )
    rule_failed = (
        base_failed
        | exceeds_percent("n_symbols", thresholds.max_symbol_percent, "n_words")
        | exceeds_percent("n_dup_lines", thresholds.max_dup_line_percent, "n_lines")
    )
    host = F.col(host) if isinstance(host, str) else host
    metrics = store(
        docs.select(
            passthrough.alias("carried"),
            host.cast("string").alias("host"),
            compute_text_metrics(text_or_empty()).alias("measures"),
        )
    )
    rule_results = metrics.select("carried", "host", "measures.*").withColumns(
        {"base_failed": base_failed, "rule_failed": rule_failed}
    )
    with_host_stats = join_dimension(
        rule_results,
        evaluate_hosts(rule_results, thresholds.max_host_failure_rate),
        "host",
    )
    is_blocked = F.coalesce("host_blocked", F.lit(False))
    return with_host_stats.withColumns(
        {"host_blocked": is_blocked, "kept": ~F.col("base_failed") & ~is_blocked}
    )
