"""Wide downloads flattened by Spark equal a plain pandas unpivot and pick."""

import math
import os

import pyarrow.parquet as pq
import pytest

from seriesflow.sources.wide import read_long_bars

FIELDS = ("open", "high", "low", "close", "adj_close", "volume")


def brute_force(path):
    table = pq.read_table(path).to_pylist()
    best = {}
    for row in table:
        tickers = set()
        for f in FIELDS:
            if row[f] is not None:
                tickers |= set(row[f])
        for t in sorted(tickers):
            values = {}
            for f in FIELDS:
                v = None if row[f] is None else row[f].get(t)
                if isinstance(v, float) and math.isnan(v):
                    v = None
                values[f] = v
            if all(v is None for v in values.values()):
                continue
            key = (t, row["ts"])
            rank = (row["requested_at"], row["batch_id"])
            if key not in best or rank > best[key][0]:
                best[key] = (rank, dict(values, batch_id=row["batch_id"]))
    return {k: v[1] for k, v in best.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_long_bars_match_brute_force(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    expected = brute_force(os.path.join(data_dir, "bars_wide.parquet"))
    got = {(r.symbol, r.ts): r.asDict() for r in read_long_bars(spark, data_dir).collect()}
    assert got.keys() == expected.keys()
    for k, e in expected.items():
        for f, v in e.items():
            g = got[k][f]
            assert (g is None and v is None) or g == pytest.approx(v), (k, f, g, v)
