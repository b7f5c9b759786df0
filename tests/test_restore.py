"""Writes that restore earlier rows, carried out by the replay of a change log, give back the earlier table."""

import pytest

from bracketry.operators.replay import replay_changes
from bracketry.operators.restore import restored_table, restoring_writes
from bracketry.schemas import CHANGE_LOG, PRODUCT
from conftest import data_dir


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_replaying_the_writes(spark, dataset):
    before, after, brackets = (spark.read.parquet(f"{data_dir(dataset)}/{t}.parquet") for t in ("product_prior", "product", "tax_bracket"))
    writes = restoring_writes(before, after, brackets).cache()
    counts = {r["writes"]: r["count"] for r in writes.groupBy("writes").count().collect()}
    assert all(counts.get(n) for n in (0, 1, 2))
    steps = []
    for r in writes.where("writes is not null").collect():
        code, seq = r["product_code"], 3 * len(steps)
        steps.append((seq, code, "D", "user", False, False, None, None, None, None, None))
        if r["writes"]:
            steps.append((seq + 1, code, "I", "user", True, True, r["old_product_name"], r["old_category"], r["insert_price"], None, None))
        if r["writes"] == 2:
            steps.append((seq + 2, code, "U", "user", False, True, None, None, r["update_price"], None, None))
    replayed = replay_changes(after, spark.createDataFrame(steps, CHANGE_LOG), brackets)
    table = restored_table(after, writes)
    columns = PRODUCT.fieldNames()
    assert table.exceptAll(replayed.select(columns)).isEmpty() and table.count() == replayed.count()
    lost = writes.where("writes is null").select("product_code")
    assert before.select(columns).join(lost, "product_code", "left_anti").exceptAll(table.select(columns)).isEmpty()
    # What cannot be restored stays as it is now.
    left = after.join(lost, "product_code", "left_semi").select(columns)
    assert left.exceptAll(table.select(columns)).isEmpty()
    assert table.join(before, "product_code", "left_anti").isEmpty()
