"""Tests for simulated annual losses against the moments of the compound Poisson model."""

import numpy as np

from lossbook.analytics.simulation import simulate_years
from tests.deliveries import claim, frame


def test_simulation_matches_model_moments_and_is_deterministic(spark):
    amounts_by_type = {
        "AUTO": [100.0] * 2500 + [float(n) for n in range(1, 200)],
        None: [5.0, 700.0],
    }
    claims = [
        claim(1, f"{2020 + n % 4}-06-01", claim_type=claim_type, claim_amount=amount)
        for claim_type, amounts in amounts_by_type.items()
        for n, amount in enumerate(amounts)
    ]
    claims += [
        claim(2, None),
        claim(3, "2010-01-01", status="PENDING"),
        claim(4, claim_amount=-1.0),
    ]
    claims_df = frame(spark, "claims", claims)
    result, repartitioned_result = (
        simulate_years(df).orderBy("claim_type", "loss_rank").toPandas()
        for df in (claims_df, claims_df.repartition(3))
    )
    assert result.equals(repartitioned_result) and len(result) == 2000

    for claim_type, amounts in amounts_by_type.items():
        trials = result[result.claim_type.fillna("") == (claim_type or "")]
        assert trials.total_loss.is_monotonic_decreasing
        assert sorted(trials.trial) == list(trials.loss_rank) == list(range(1, 1001))
        assert set(trials.largest_loss) <= {0.0, *amounts}
        for samples, severities in (
            (trials.claim_count, np.ones(len(amounts))),
            (trials.total_loss, np.array(amounts)),
        ):
            mean, variance, fourth_cumulant = (
                (severities**power).sum() / 4 for power in (1, 2, 4)
            )
            assert abs(samples.mean() - mean) < 4 * np.sqrt(variance / 1000)
            assert abs(samples.var() - variance) < 4 * np.sqrt(
                (fourth_cumulant + 2 * variance**2) / 1000
            )
