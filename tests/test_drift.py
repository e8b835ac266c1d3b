"""Feature drift equals a plain comparison of both windows' values."""

import pytest

from clickmart.operators.drift import MEASURED, feature_drift


def _share(values, limit):
    return sum(v <= limit for v in values) / len(values)


def test_equals_plain_comparison(spark):
    windows = {
        "base": [1, 1, 2, 5, None, 9], "same": [9, 5, 2, 1, 1], "moved": [6, 7, 7, 8], "none": [None, None],
    }
    rows = [(name, user, *[value] * len(MEASURED)) for name, values in windows.items() for user, value in enumerate(values)]
    rows.append(("moved", None, *[100] * len(MEASURED)))
    schema = ", ".join(["window_name string", "user_id bigint", *(f"{c} int" for c in MEASURED)])
    result = feature_drift(spark.createDataFrame(rows, schema), "base").collect()

    assert len(result) == len(windows) * len(MEASURED)
    base = [v for v in windows["base"] if v is not None]
    for row in result:
        values = [v for v in windows[row.window_name] if v is not None]
        assert row.users == len(values)
        if not values:
            assert row.mean_value is None and row.drift is None
            continue
        assert row.mean_value == pytest.approx(sum(values) / len(values))
        assert row.drift == pytest.approx(max(abs(_share(values, x) - _share(base, x)) for x in base + values))
