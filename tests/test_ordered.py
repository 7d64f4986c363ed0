"""Sliced order-dependent helpers give the same answer for any slice width."""

import math

import pytest
from pyspark.sql import functions as F
from chamberflow.plans import analysis as AN


def test_seasonal_emission_matches_direct_sum(spark, odd):
    fluxes = AN.session_flux_job(spark, odd).where(F.col("ch4_flux").isNotNull()).toPandas()
    got = {r.chamber_id: r for r in AN.seasonal_cumulative_emission_job(spark, odd).collect()}
    for chamber, grp in fluxes.groupby("chamber_id"):
        g = grp.sort_values(["start_time", "session_number"])
        t = g["start_time"].astype("datetime64[us]").astype("int64").to_numpy() / 1e6
        f = g["ch4_flux"].to_numpy()
        total = sum((f[i] + f[i - 1]) / 2 * (t[i] - t[i - 1]) for i in range(1, len(f))) * 16.04e-3
        row = got[chamber]
        assert row.sessions == len(g)
        assert math.isclose(row.cumulative_ch4_mg_m2, total, rel_tol=1e-9, abs_tol=1e-9)
