"""Physical plans: filters and columns reach the Parquet scan, hot paths stay in the JVM."""

from __future__ import annotations

from gradeline.operators import models as md
from gradeline.plans import flowers, logistic, runs
from gradeline.sources.tables import read_table

from .conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_checkpoint_filter_is_pushed_to_the_scan(spark):
    root = data_dir("sf0.001")
    t = md.checkpoint_rows(read_table(spark, root, "checkpoint_tensors"), "r1", 3).select("kind", "i")
    plan = _plan(t)
    assert "PushedFilters: [IsNotNull(run_id), IsNotNull(epoch), EqualTo(run_id,r1), EqualTo(epoch,3)]" in plan
    assert "ReadSchema: struct<run_id:string,epoch:int,kind:string,i:int>" in plan


def test_scoring_has_no_python_udf(spark):
    root = data_dir("sf0.001")
    for df in (logistic.score_logistic(spark, root), logistic.logistic_gradient(spark, root),
               flowers.feature_statistics(spark, root), runs.run_summary(spark, root)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_batch_log_aggregates_use_one_exchange(spark):
    root = data_dir("sf0.001")
    plan = _plan(runs.epoch_loss(spark, root))
    assert plan.count("Exchange hashpartitioning") == 1, plan
