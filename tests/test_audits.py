from lexwake.operators.audits import audit_duplicate_rows
from tests.compare import assert_rows
from tests.costs import stage_costs


def test_duplicate_audit_uses_one_task_per_input_split(spark, large_log, configured):
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    with configured(no_coalesce_conf), stage_costs(spark) as stages:
        counts_df = audit_duplicate_rows({"log": large_log})
    assert_rows(counts_df, [("log", 1200, 1200)])
    assert [stage.n_tasks for stage in stages] == [12, 12, 1]
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions
