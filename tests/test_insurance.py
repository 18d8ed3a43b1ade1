"""Insurance jobs against their DuckDB statements at sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from tests.support import assert_same_rows, duck
from vitrina.plans import insurance as ins

CASES = [
    (ins.policy_renewals, ins.RENEWALS_SQL),
    (ins.policyholders_clean, ins.HOLDERS_SQL),
    (ins.payments_clean, ins.PAYMENTS_SQL),
    (ins.insurance_income_refresh, ins.YEARLY_INCOME_SQL),
    (ins.income_by_segment, ins.INCOME_BY_SEGMENT_SQL),
    (ins.income_pivot_by_year, ins.INCOME_PIVOT_SQL),
    (ins.audience_income_bands, ins.INCOME_BANDS_SQL),
    (ins.audience_affinity, ins.AFFINITY_SQL),
    (ins.income_monthly_trend, ins.MONTHLY_INCOME_TREND_SQL),
    (ins.holder_age_profile, ins.AGE_PROFILE_SQL),
    (ins.holder_lifetime_value, ins.LIFETIME_VALUE_SQL),
    (ins.product_line_cross_holding, ins.CROSS_HOLDING_SQL),
    (ins.payer_lapse, ins.PAYER_LAPSE_SQL),
    (ins.payment_method_failures, ins.PAYMENT_FAILURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


def test_band_shares_sum_to_one(spark, sf001):
    bands = ins.audience_income_bands(spark, sf001)
    sums = bands.groupBy("segment").sum("share").collect()
    assert all(abs(r[1] - 1) < 1e-9 for r in sums)
