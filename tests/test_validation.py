"""Blocked validation: what each model learned from, and that the groups depend on the rows' keys only."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from airshed.operators import ml
from airshed.operators.ml import deal_groups
from airshed.plans import features, validation


def test_no_model_knows_the_site_or_the_week(spark, sf001, scratch, monkeypatch):
    learned = []
    fit = validation.fit_forest
    monkeypatch.setattr(validation, "fit_forest", lambda train, *a, **k: learned.append(
        {(r.site, r.date) for r in train.select("site", "date").collect()}) or fit(train, *a, **k))
    rows = validation.pm25_blocked_validation(spark, sf001, scratch, 3, 3, trees=10, max_depth=6).collect()
    given = features.complete_case_matrix(spark, sf001).select("site", "date", "pm25").collect()
    assert sorted((r.site, r.date, r.pm25) for r in rows) == sorted(map(tuple, given))
    assert {r.site_group for r in rows} == {r.week_group for r in rows} == {0, 1, 2}
    assert len({(r.site, r.site_group) for r in rows}) == len({r.site for r in rows})
    weeks = {(r.date.isocalendar()[:2], r.week_group) for r in rows}
    assert len(weeks) == len({w for w, _ in weeks})

    for s in range(3):
        for w in range(3):
            assert {(r.site, r.date) for r in rows if r.site_group != s and r.week_group != w} in learned
    everything = {(r.site, r.date) for r in rows}
    folds = [everything - known for known in learned if len(known) > 0.7 * len(everything)]
    assert len(folds) == 5 and sum(map(len, folds)) == len(everything) and set().union(*folds) == everything

    mean = sum(r.pm25 for r in rows) / len(rows)
    for name in ("pred_blocked", "pred_random"):
        assert sum(abs(r[name] - r.pm25) for r in rows) < sum(abs(mean - r.pm25) for r in rows)
    metrics = {r.split: r.n for r in spark.read.parquet(os.path.join(scratch, "metrics")).collect()}
    assert metrics == {"unknown sites and weeks": len(rows), "random": len(rows)}
    assert spark.read.parquet(os.path.join(scratch, "block_errors")).agg(F.sum("n")).first()[0] == len(rows)


def test_partitions_follow_the_number_of_rows(spark, sf001, scratch, monkeypatch):
    """Every partition sends the sums of all tree nodes, whatever the number of its rows."""
    parts = set()
    fit = validation.fit_forest
    monkeypatch.setattr(ml, "ROWS_OF_ONE_TASK", 100)
    monkeypatch.setattr(validation, "fit_forest", lambda train, *a, **k: parts.add(train.rdd.getNumPartitions()) or fit(train, *a, **k))
    n = validation.pm25_blocked_validation(spark, sf001, scratch, 2, 2, trees=2, max_depth=2).count()
    assert parts == {ml.learner_partitions(n)} and max(parts) > 3


def test_groups(spark):
    rows = spark.createDataFrame([(f"s{i % 7}", i) for i in range(40)], "site string, i int")
    dealt = {tuple(r) for r in deal_groups(rows, "site", 3, "g").select("site", "g").collect()}
    again = {tuple(r) for r in deal_groups(rows.repartition(5).orderBy(F.desc("i")), "site", 3, "g").select("site", "g").collect()}
    assert dealt == again and len(dealt) == 7 and {g for _, g in dealt} == {0, 1, 2}
    for few in (1, 2, 3):
        groups = {r.g for r in deal_groups(rows.where(F.col("i") < few), "site", 3, "g").collect()}
        assert len(groups) == few
    assert deal_groups(rows.where("false"), "site", 3, "g").collect() == []


def test_nothing_to_learn_from(spark):
    rows = spark.createDataFrame([("a", 1.0)], "site string, pm25 double").withColumns(
        {f: F.lit(1.0) for f in validation.FEATURES})
    always = F.lit(True)
    got = validation.predict_left_out(rows, [(always, ~always)], "pred", 2, 2).collect()
    assert len(got) == 1 and got[0].pred is None
