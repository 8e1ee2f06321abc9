"""Usage anomalies on hand-built months."""

import math

from telmart.operators.analytics import usage_anomalies


def test_a_month_that_differs_from_equal_months_is_reported(spark):
    months = {1: [0, 0, 0, 0, 338.64, 0], 2: [5.1] * 5 + [0.2], 3: [7.3] * 6}
    rows = [(10 * c + m, c, 1, 20250101 + 100 * m, gb, 0, 0) for c, used in months.items() for m, gb in enumerate(map(float, used))]
    df = spark.createDataFrame(rows, "usage_id long, customer_id long, product_id long, date_ref_id int, data_usage_gb double, "
                                     "voice_minutes int, sms_count int")
    got = {r.customer_id: (float(r.data_gb), r.stddev_gb, r.z_score) for r in usage_anomalies(df).collect()}
    assert got == {1: (338.64, 0.0, math.inf), 2: (0.2, 0.0, -math.inf)}
