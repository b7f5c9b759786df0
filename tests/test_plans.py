"""Physical plans: the shapes that matter at scale."""
from bracketry.operators.pricing import reprice_on_update
from bracketry.plans import catalog_reports
from bracketry.sources.tables import read_table
from conftest import data_dir


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_point_lookup_pushes_filter_and_prunes_columns(spark):
    plan = _plan(catalog_reports.lookup_product(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(product_code), EqualTo(product_code,PR-0000000010)]" in plan
    assert "category" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_checkpointed_result_is_the_same_data_read_from_reliable_storage(spark):
    from pyspark.sql import functions as F

    from bracketry.runtime import materialize
    df = spark.range(1000).withColumn("k", F.col("id") % 7).repartition(8, "k")
    kept = materialize(df)
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, df.collect()))
    assert "Scan ExistingRDD" in _plan(kept) or "LogicalRDD" in kept._jdf.queryExecution().optimizedPlan().toString()
