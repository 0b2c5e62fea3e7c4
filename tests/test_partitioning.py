"""Results do not depend on how the data is partitioned."""

from __future__ import annotations

import pytest

from tidewater.plans import fraud, sensors


@pytest.mark.parametrize("job", [fraud.atm_risk_sequence, fraud.atm_window_alerts,
                                 sensors.sensor_window_fold, fraud.atm_late_transactions])
def test_same_rows_for_any_shuffle_width(spark, tables_dir, job):
    results = []
    for width in ("1", "7", "31"):
        spark.conf.set("spark.sql.shuffle.partitions", width)
        results.append(sorted(map(tuple, job(spark, tables_dir).collect()), key=repr))
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert results[0] == results[1] == results[2]
