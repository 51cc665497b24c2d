"""Tests for base quality counts and the risk guarantees of calibrated cutoffs."""

import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from staylens.llm import binomial, quality, queries
from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpora import index_by_doc_id, documents, random_text, run_sql


def test_base_counts_match_reference_sql(spread, odd_corpus, odd_documents):
    expected = run_sql(queries.BASE_QUALITY_SQL, odd_documents)
    verdicts = queries.quality_verdicts(spread, odd_corpus)
    assert_same_rows(verdicts.select(expected.column_names), to_tuples(expected))
    assert verdicts.where("base_failed AND kept").isEmpty()


@pytest.mark.parametrize(
    "successes, trials", [(0, 1), (0, 300), (3, 40), (39, 40), (40, 40)]
)
def test_binomial_cdf_and_upper_bound_are_exact(successes, trials):
    def reference_cdf(p: float) -> float:
        counts = range(successes + 1)
        return sum(
            math.comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in counts
        )

    assert binomial.binomial_cdf(successes, trials, 0.1) == pytest.approx(
        reference_cdf(0.1)
    )
    bound = binomial.clopper_pearson_upper_bound(successes, trials, 0.05)
    assert (
        bound == 1
        if successes == trials
        else reference_cdf(bound) == pytest.approx(0.05)
    )


def test_risk_limit_violation_rate_is_within_significance_level():
    rng, risks = np.random.default_rng(0), []
    for _ in range(300):
        slack_histogram = Counter(
            rng.integers(1, quality.CUTOFF_STEPS + 1, size=200).tolist()
        )
        slack, _, _, bound = quality.find_min_safe_slack(
            slack_histogram, risk=0.1, doubt=0.1
        )
        assert bound <= 0.1
        risks.append(1 - slack / quality.CUTOFF_STEPS)
    assert np.mean(np.array(risks) > 0.1) <= 0.1 and np.mean(risks) > 0.05


def test_calibrates_slack_per_stratum_from_good_documents(spark):
    # Uppercase text signals low quality in `plain` and the null stratum, but is normal in `capitals`.
    case_counts = {
        ("plain", False, 1): 600,
        ("plain", True, 0): 1_200,
        (None, False, 1): 300,
        (None, True, None): 10,
        ("capitals", True, 1): 200,
        ("scarce", False, 1): 20,
        ("scarce", True, None): 10,
        ("unlabelled", True, None): 10,
    }
    rows = [case for case, count in case_counts.items() for _ in range(count)]
    texts = [
        random_text(i, 60).upper() if is_upper else random_text(i, 60)
        for i, (_, is_upper, _) in enumerate(rows)
    ]
    measures_df = quality.with_quality_measures(
        documents(spark, texts, lang=[row[0] for row in rows])
    )
    labels = spark.createDataFrame(
        [(i, row[2]) for i, row in enumerate(rows)], "doc_id long, quality int"
    )
    calibration = quality.calibrate_cutoffs(measures_df, labels.union(labels))
    verdicts = index_by_doc_id(quality.apply_quality_rules(measures_df, calibration))
    rejected_counts = Counter(
        rows[doc_id] for doc_id, row in verdicts.items() if not row["kept"]
    )
    assert rejected_counts == {("plain", True, 0): 1_200, (None, True, None): 10}
    assert {rule for row in verdicts.values() for rule in row["failed_rules"]} == {
        "capitals"
    }
    strata = {row.stratum: row for row in calibration.strata.collect()}
    assert strata["plain"].risk_bound == pytest.approx(
        1 - (0.05 / 4) ** (1 / strata["plain"].n_good)
    )


def test_drops_low_quality_docs_missed_by_base_rules_and_keeps_good_docs(
    spark, medium_data
):
    verdicts = index_by_doc_id(
        queries.quality_verdicts(spark, medium_data).where("NOT base_failed")
    )
    labels = pq.read_table(f"{medium_data}/labels.parquet").to_pylist()
    outcomes = [
        (row["quality"], verdicts[row["doc_id"]]["kept"])
        for row in labels
        if row["doc_id"] in verdicts
    ]
    assert np.mean([is_kept for is_good, is_kept in outcomes if is_good]) >= 0.97
    assert np.mean([is_kept for is_good, is_kept in outcomes if not is_good]) < 0.6
