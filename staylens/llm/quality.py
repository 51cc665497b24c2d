"""Quality rules with cutoffs calibrated to bound the false rejection rate.

Labelled documents are split into a training set and a holdout. The training set is used to propose
a cutoff for each rule. The holdout then determines, per stratum, how far all cutoffs must be
relaxed (the *slack*) for an exact binomial test to show that the false rejection rate is at most
`risk`. Slack values are tested in a fixed sequence, which needs no multiple-testing correction, and
the significance level `doubt` is Bonferroni-corrected across strata. The bound therefore holds for
all strata simultaneously with probability `1 - doubt` (Angelopoulos et al., "Learn then test",
2021), for documents that pass the base rules and follow the same distribution as the labelled data.
"""

import string
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm import binomial
from staylens.llm.arrays import (
    mix64,
    offsets_to_segment_ids,
    concat_ranges,
    to_byte_buffer,
    segment_sums,
    to_struct_array,
)
from staylens.llm.columns import (
    attach,
    map_text_chunks,
    unique_column_name,
    with_struct_fields,
)
from staylens.llm.labels import deduplicate_labels
from staylens.llm.words import WHITE_SPACE, Words
from staylens.operators.joins import join_lookup, explode_alternatives
from staylens.sources.scratch import materialise

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Byte values counted by each measure. 0x80 to 0xBF are UTF-8 continuation bytes.
_COUNTED_BYTES = {
    "word_chars": bytes(set(range(256)) - set(WHITE_SPACE) - set(range(0x80, 0xC0))),
    "n_symbols": b"#*$%&|<>",
    "n_marks": string.punctuation.encode(),
    "n_digits": string.digits.encode(),
    "n_capitals": string.ascii_uppercase.encode(),
}
MEASURES = ("n_words", *_COUNTED_BYTES, "n_lines", "n_dup_lines", "n_repeat_words")

# Each rule is a ratio in [0, 1], given as (numerator, denominator). Higher means lower quality.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "marks": ("n_marks", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "short_words": ("n_words", "word_chars"),
    "long_words": ("word_chars - n_words", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}

# Number of quantization steps for cutoffs and slack. At maximum slack no rule rejects anything.
CUTOFF_STEPS = 200

# Class weight of good documents relative to bad ones when proposing cutoffs.
_GOOD_WEIGHT = 4


@dataclass(frozen=True)
class Calibration:
    """The proposed `cutoffs` of the selected rules, in steps, and the slack for each stratum.

    `strata` has the columns `stratum`, `slack`, `n_good` (good documents in the holdout),
    `n_rejected` (those rejected at that slack) and `risk_bound` (the upper confidence bound on the
    false rejection rate).
    """

    cutoffs: Mapping[str, int]
    stratum: str
    strata: DataFrame


def with_quality_measures(docs: DataFrame) -> DataFrame:
    """Add the `MEASURES` columns, which are all 0 for an empty text, and the `base_failed` flag.

    Words are separated by ASCII whitespace, and blank lines are ignored. A line is a duplicate if
    it equals an earlier one. A word is repeated if it is part of a trigram that occurs more than
    once in the text. The base rules reject texts with too few words or too many repeated words.
    """
    return_type = f"struct<{', '.join(f'{name} bigint' for name in MEASURES)}>"
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    measured_docs = with_struct_fields(
        docs, map_text_chunks(_measure_chunk, return_type)
    )
    return measured_docs.withColumn("base_failed", F.expr(base_failed))


def calibrate_cutoffs(
    measured_docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: float = 0.03,
    doubt: float = 0.05,
) -> Calibration:
    """Calibrate cutoffs using all `labels` (`doc_id`, `quality`), where 1 is good and 0 is bad.

    Null is treated as its own stratum. A stratum with too few good documents to reach significance
    gets maximum slack, so only the base rules apply to it.
    """
    eligible_docs = measured_docs.where(~F.col("base_failed")).select(
        F.col("doc_id").cast("bigint"), F.col(stratum).alias("stratum"), *MEASURES
    )
    labelled = materialise(
        join_lookup(eligible_docs, deduplicate_labels(labels, "quality"), ["doc_id"])
    )
    is_train = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    cutoffs = _propose_cutoffs(labelled.where(is_train))
    slack_histograms = (
        labelled.where(~is_train & F.col("label"))
        .groupBy("stratum", _required_slack(cutoffs).alias("slack"))
        .count()
        .groupBy("stratum")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("slack", "count"))).alias(
                "by_slack"
            )
        )
    )
    alpha_per_stratum = doubt / max(slack_histograms.count(), 1)
    safe_slack_udf = F.udf(
        lambda slack_counts: find_min_safe_slack(slack_counts, risk, alpha_per_stratum),
        "struct<slack int, n_good bigint, n_rejected bigint, risk_bound double>",
    )
    strata = slack_histograms.select(
        "stratum", safe_slack_udf("by_slack").alias("safe")
    ).select("stratum", "safe.*")
    return Calibration(cutoffs, stratum, materialise(strata))


def apply_quality_rules(
    measured_docs: DataFrame, calibration: Calibration
) -> DataFrame:
    """Add `failed_rules` and `kept`, which is true if a text passes the calibrated and base rules.

    Strata not seen during calibration get maximum slack.
    """
    slack_col = unique_column_name(measured_docs, "slack")
    slack_by_stratum = calibration.strata.select(
        "stratum", F.col("slack").alias(slack_col)
    )
    slack = F.coalesce(slack_col, F.lit(CUTOFF_STEPS))
    failed_rules = [
        F.when(_required_slack({rule: cutoff}) > slack, rule)
        for rule, cutoff in calibration.cutoffs.items()
    ]
    return (
        attach(measured_docs, {"stratum": F.col(calibration.stratum)}, slack_by_stratum)
        .withColumn(
            "failed_rules",
            F.array_compact(F.array(*failed_rules).cast("array<string>")),
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop(slack_col)
    )


def find_min_safe_slack(
    slack_counts: Mapping[int, int], risk: float, doubt: float
) -> tuple[int, int, int, float]:
    """Decrease the slack from its maximum for as long as the binomial test passes.

    `slack_counts` maps each slack value to the number of good documents that require it to pass.
    """
    n_good = sum(slack_counts.values())
    slack = CUTOFF_STEPS
    n_rejected = 0
    while (
        slack
        and binomial.binomial_cdf(n_rejected + slack_counts.get(slack, 0), n_good, risk)
        <= doubt
    ):
        n_rejected += slack_counts.get(slack, 0)
        slack -= 1
    risk_bound = (
        binomial.clopper_pearson_upper_bound(n_rejected, n_good, doubt)
        if slack < CUTOFF_STEPS
        else 0.0
    )
    return slack, n_good, n_rejected, risk_bound


def _quantized_ratio(rule: str) -> Column:
    """Return a rule's ratio, rounded up to a whole number of steps."""
    numerator, denominator = RULES[rule]
    return F.expr(
        f"int(ceil({CUTOFF_STEPS} * ({numerator}) / greatest({denominator}, 1)))"
    )


def _required_slack(cutoffs: Mapping[str, int]) -> Column:
    """Return how many steps the cutoffs must be relaxed towards 1 for a document to pass them all."""
    rule_slacks = [
        F.ceil(
            (_quantized_ratio(rule) - cutoff) * CUTOFF_STEPS / (CUTOFF_STEPS - cutoff)
        )
        for rule, cutoff in cutoffs.items()
    ]
    return F.array_max(F.array(F.lit(0), *rule_slacks)).cast("int")


def _propose_cutoffs(labelled: DataFrame) -> dict[str, int]:
    """Greedily add the rule and cutoff with the highest gain on the documents not yet rejected."""
    cutoffs: dict[str, int] = {}
    while unused_rules := [rule for rule in RULES if rule not in cutoffs]:
        levels = (
            {"rule": F.lit(i), "level": _quantized_ratio(rule)}
            for i, rule in enumerate(unused_rules)
        )
        histogram = (
            labelled.where(_required_slack(cutoffs) == 0)
            .select("label", explode_alternatives(*levels))
            .groupBy("rule", "level")
            .agg(F.sum(F.when(F.col("label"), -_GOOD_WEIGHT).otherwise(1)))
        )
        gain_at_level = np.zeros((len(unused_rules), CUTOFF_STEPS + 1), np.int64)
        for rule, level, gain in histogram.collect():
            gain_at_level[rule, level] = gain
        gain_above = gain_at_level.sum(axis=1, keepdims=True) - gain_at_level.cumsum(
            axis=1
        )
        if gain_above.max() <= 0:
            break
        # Break ties by picking the rule with the most optimal cutoffs and taking their median.
        is_best = gain_above == gain_above.max()
        rule = is_best.sum(axis=1).argmax()
        candidates = np.flatnonzero(is_best[rule])
        cutoffs[unused_rules[rule]] = int(candidates[len(candidates) // 2])
    return cutoffs


def _measure_chunk(texts: pa.StringArray) -> pa.StructArray:
    data, offsets = to_byte_buffer(texts)
    byte_counts = np.bincount(
        offsets_to_segment_ids(offsets) * 256 + data, minlength=256 * len(texts)
    )
    byte_counts = byte_counts.reshape(-1, 256)
    lines_per_doc = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    words = Words.of(texts)
    return to_struct_array(
        n_words=np.diff(words.bounds),
        **{
            name: byte_counts[:, list(byte_values)].sum(axis=1)
            for name, byte_values in _COUNTED_BYTES.items()
        },
        n_lines=pa.array(map(len, lines_per_doc)),
        n_dup_lines=pa.array(len(lines) - len(set(lines)) for lines in lines_per_doc),
        n_repeat_words=_count_repeated_words(words),
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    trigrams, offsets = words.shingles(3)
    doc_trigram_keys = trigrams + mix64(
        offsets_to_segment_ids(offsets).astype(np.uint64)
    )
    _, inverse, counts = np.unique(
        doc_trigram_keys, return_inverse=True, return_counts=True
    )
    repeat_starts = concat_ranges(words.bounds[:-1], np.diff(offsets))[
        counts[inverse] > 1
    ]
    is_repeated = np.zeros(words.bounds[-1], bool)
    is_repeated[repeat_starts[:, None] + np.arange(3)] = True
    return segment_sums(is_repeated, words.bounds)
