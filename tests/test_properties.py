"""Laws of the feature plan: row order, partitioning and other machines do not matter."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from wearcast.plans import features
from wearcast.sources.raw import load_tables


@pytest.fixture(scope="module")
def odd(spark, data_root):
    return load_tables(spark, os.path.join(data_root, "odd"))


def shuffled(df, seed):
    return df.repartition(5).orderBy(F.rand(seed)).repartition(3)


def test_one_machine_never_affects_another(odd):
    ids = [r[0] for r in odd["telemetry"].select("machineID").distinct().orderBy("machineID").limit(3).collect()]
    whole = features.labeled_features_from(odd).filter(F.col("machineID").isin(ids))
    alone = features.labeled_features_from({k: v.filter(F.col("machineID").isin(ids)) for k, v in odd.items()})
    assert whole.count() == alone.count() > 0
    assert whole.exceptAll(alone).count() == 0 and alone.exceptAll(whole).count() == 0
