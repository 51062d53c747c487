"""Quality rules with cutoffs calibrated to bound the false rejection rate.

Follows Angelopoulos et al., "Learn then Test" (2021). In each stratum, such as a language, a third
of the labelled documents are used to propose candidate cutoff sets, from conservative to
aggressive. The rest form a holdout on which each set gets an exact binomial test, with the null
hypothesis that it rejects more than the allowed fraction of good documents. Holm's correction is
applied across the tests of all strata. Each stratum uses the best set that passed, and falls back
to the base rules alone if none did.

Uses only the DataFrame API. Texts are scanned once; later steps use a few statistics per document.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    exp,
    explode,
    expr,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    ln,
    log1p,
    map_from_arrays,
    max_by,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from estiva.functions.columns import column
from estiva.llm.corpus import binary_labels, select_id_and_text
from estiva.llm.text_statistics import COUNT_COLUMNS, compute_text_statistics
from estiva.operators.joins import salted_join
from estiva.operators.ordered import add_row_number
from estiva.session import materialize, scratch_space

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Each rule's measure, as a SQL expression over the count columns. Range 0 to 1; higher is worse.
RULES = {
    "symbols": "n_symbols / word_chars",
    "duplicate_lines": "n_dup_lines / n_words",
    "repeated_words": "n_repeat_words / n_words",
    "short_words": "n_words / word_chars",
    "long_words": "1 - n_words / word_chars",
}

# Cost of rejecting a good document relative to keeping a bad one. Each weight yields a cutoff set.
PENALTY_WEIGHTS = (16, 2)

_GRID_RESOLUTION = 1000
_TERMS_PER_BATCH = 4096


@dataclass(frozen=True)
class RiskControl:
    """The false rejection guarantee and the rules it applies to.

    With probability ``confidence`` over the labelled sample, in all strata simultaneously, the
    cutoffs reject at most ``max_false_rejection`` of the good documents that pass the base rules.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.9
    rules: Mapping[str, str] = field(default_factory=lambda: RULES)

    def measures(self) -> Column:
        """Return a map column from rule name to measure, rounded up to the cutoff grid."""
        values = [
            ceil(expr(measure) * _GRID_RESOLUTION) / _GRID_RESOLUTION
            for measure in self.rules.values()
        ]
        return map_from_arrays(lit(list(self.rules)), array(*values))


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    control: RiskControl = RiskControl(),
    id_col: str = "doc_id",
    text_col: str = "text",
    stratum_col: str = "lang",
    label_col: str = "quality",
) -> DataFrame:
    """Return ``(doc_id, *COUNT_COLUMNS, base_failed, kept, stratum, broken_rules)`` for each row.

    A text fails the base rules if it has under 50 words (including null and empty texts) or more
    than half of its words are in repeated windows. Other texts are kept unless they exceed a
    certified cutoff for their stratum; a measure equal to the cutoff passes. Null is treated as its
    own stratum.

    Label 1 is good and 0 is bad. Null and conflicting labels are ignored, and duplicate texts count
    once in calibration. Null and duplicate ids are passed through, other columns are ignored, and
    empty input gives an empty result. Texts are never truncated.
    """
    stratum = column(stratum_col).cast("string").alias("stratum")
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    texts = select_id_and_text(docs, id_col, text_col, stratum).withColumn(
        "text_hash", xxhash64("text")
    )
    statistics = materialize(compute_text_statistics(texts)).withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | too_repetitive
    )
    calibration = calibrate_cutoffs(
        statistics, binary_labels(labels, id_col, label_col), control
    )
    selected_cutoffs = calibration.where("chosen").select("stratum", "cutoffs")
    violations = when(~col("base_failed"), _violated_rules(control.measures()))
    return (
        _join_strata(statistics, selected_cutoffs, "left")
        .withColumn("broken_rules", coalesce(violations, array()))
        .withColumn("kept", ~col("base_failed") & (size("broken_rules") == 0))
        .select(
            "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "stratum", "broken_rules"
        )
    )


def calibrate_cutoffs(
    statistics: DataFrame, labels: DataFrame, control: RiskControl
) -> DataFrame:
    """Return the test result and ``chosen`` flag for each ``stratum`` and candidate ``cutoffs``.

    ``statistics`` has ``doc_id``, ``stratum``, ``text_hash``, ``base_failed`` and the counts.
    ``labels`` has ``(doc_id, good)``.
    """
    with scratch_space(statistics.sparkSession) as keep:
        # Duplicate texts are not independent samples and must not leak across the holdout split.
        labelled = materialize(
            statistics.where(~col("base_failed"))
            .join(labels, "doc_id")
            .dropDuplicates(["stratum", "good", "text_hash"])
            .withColumn("held_out", pmod("text_hash", 3) > 0)
            .select("stratum", "good", "held_out", control.measures().alias("measures"))
        )
        candidates = materialize(_propose_cutoffs(labelled.where(~col("held_out"))))
        is_rejected = size(_violated_rules(col("measures"))) > 0
        test_results = materialize(
            _join_strata(labelled.where("held_out"), candidates, "inner")
            .groupBy("stratum", "cutoffs")
            .agg(
                count_if("good").alias("n_good"),
                count_if(col("good") & is_rejected).alias("good_rejected"),
                count_if(~col("good") & is_rejected).alias("bad_rejected"),
            )
            .withColumn(
                "p_value",
                binomial_cdf(
                    col("good_rejected"), col("n_good"), control.max_false_rejection
                ),
            )
        )
        is_certified = col("p_value") < _holm_threshold(
            test_results, 1 - control.confidence
        )
        gain = col("bad_rejected") - min(PENALTY_WEIGHTS) * col("good_rejected")
        rank_window = Window.partitionBy("stratum").orderBy(
            ~is_certified, -gain, "cutoffs"
        )
        is_chosen = is_certified & (gain >= 0) & (row_number().over(rank_window) == 1)
        return keep(
            test_results.withColumns({"certified": is_certified, "chosen": is_chosen})
        )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Compute the exact binomial CDF, ``P(X <= successes)``, by summing terms in log space."""
    log_odds = math.log(probability) - math.log1p(-probability)

    def add_term(acc: Column, i: Column) -> Column:
        term = acc["term"] + ln((trials - i + 1) / i) + log_odds
        total = greatest(acc["sum"], term) + log1p(exp(-F.abs(acc["sum"] - term)))
        return when(i == 0, acc).otherwise(
            struct(term.alias("term"), total.alias("sum"))
        )

    def add_batch(acc: Column, first: Column) -> Column:
        last = least(first + _TERMS_PER_BATCH - 1, successes)
        return aggregate(sequence(first, last), acc, add_term)

    log_p_zero = trials * math.log1p(-probability)
    return aggregate(
        sequence(lit(0), successes, lit(_TERMS_PER_BATCH)),
        struct(log_p_zero.alias("term"), log_p_zero.alias("sum")),
        add_batch,
        lambda acc: least(exp(acc["sum"]), lit(1.0)),
    )


def _propose_cutoffs(labelled: DataFrame) -> DataFrame:
    """Return distinct ``(stratum, cutoffs)`` candidates.

    For each penalty weight and rule, select the cutoff with the highest positive gain, if any.
    Cutoffs are midpoints between adjacent observed measures. The gain is penalised by one extra
    false rejection to allow for unseen documents. Window functions run over histogram bins rather
    than documents.
    """
    histogram = (
        labelled.select("stratum", "good", explode("measures").alias("rule", "measure"))
        .groupBy("stratum", "rule", "measure")
        .agg(count_if("good").alias("good"), count_if(~col("good")).alias("bad"))
    )
    measure_window = Window.partitionBy("stratum", "rule").orderBy(desc("measure"))
    gain = col("bad") - col("price") * (col("good") + 1)
    return (
        histogram.withColumns(
            {
                "cutoff": (col("measure") + lead("measure").over(measure_window)) / 2,
                "good": F.sum("good").over(measure_window),
                "bad": F.sum("bad").over(measure_window),
            }
        )
        .withColumn("price", explode(lit(list(PENALTY_WEIGHTS))))
        .where(isnotnull("cutoff") & (gain > 0))
        .groupBy("stratum", "rule", "price")
        .agg(max_by("cutoff", struct(gain, "cutoff")).alias("cutoff"))
        .groupBy("stratum", "price")
        .agg(sort_array(collect_list(struct("rule", "cutoff"))).alias("cutoffs"))
        .select("stratum", "cutoffs")
        .distinct()
    )


def _holm_threshold(test_results: DataFrame, alpha: float) -> float:
    """Return the p-value where Holm's step-down procedure stops. Smaller ones are significant."""
    ranked = add_row_number(test_results.select("p_value"), ["p_value"])
    fails = col("p_value") * (test_results.count() - col("place") + 1) > alpha
    return ranked.agg(coalesce(F.min(when(fails, col("p_value"))), lit(1.0))).first()[0]


def _violated_rules(measures: Column) -> Column:
    return F.filter("cutoffs", lambda limit: measures[limit["rule"]] > limit["cutoff"])[
        "rule"
    ]


def _join_strata(df: DataFrame, strata_df: DataFrame, how: str) -> DataFrame:
    # Wrap the key in an array for a null-safe join: arrays containing null still compare equal.
    join_key = array("stratum")
    lookup = strata_df.withColumn("key", join_key).drop("stratum")
    return salted_join(df.withColumn("key", join_key), lookup, ["key"], how).drop("key")
