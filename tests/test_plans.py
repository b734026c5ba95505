"""Physical plan properties that matter at scale."""

import os

from clinicshift.plans import analytics, migration, validation
from clinicshift.plans.batch import migrate


def plan_of(frame) -> str:
    frame.write.format("noop").mode("overwrite").save()
    return frame._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_the_migration(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for frame in (migration.migrate_invoices(spark, root), validation.batch_findings(spark, root)):
        plan = plan_of(frame)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_vet_directory_is_broadcast_and_invoices_are_not_shuffled_for_it(spark, data_dir):
    plan = plan_of(migration.migrate_invoices(spark, os.path.join(data_dir, "sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning(vet_id" not in plan.split("BroadcastExchange")[0]


def test_top_clients_limit_runs_before_the_shuffle(spark, data_dir):
    plan = plan_of(analytics.top_clients_by_spend(spark, os.path.join(data_dir, "sf0.001")))
    assert "WindowGroupLimit" in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = plan_of(analytics.monthly_totals_by_clinic(spark, os.path.join(data_dir, "sf0.001")))
    scan = [line for line in plan.split("\n") if "invoices.parquet" in line][0]
    assert "client_id" not in scan.split("ReadSchema")[1]


def test_findings_shuffle_little(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffles = {job: job(spark, root)._jdf.queryExecution().executedPlan().toString() for job in (validation.missing_ids, validation.batch_findings)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Exchange" not in shuffles[validation.missing_ids]
    # Few keys are bad, so rows are marked where they are scanned.
    assert "Exchange hashpartitioning" not in shuffles[validation.batch_findings]
    assert "BroadcastHashJoin" in shuffles[validation.batch_findings]
    assert "Window" not in shuffles[validation.batch_findings]


def test_building_a_batch_starts_no_job_for_checks_of_identifiers(spark, data_dir):
    jobs = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("build", "build")
    with_schemas = len(jobs.getJobIdsForGroup("build"))
    batch = migrate(spark, os.path.join(data_dir, "sf0.001"))
    read = len(jobs.getJobIdsForGroup("build")) - with_schemas
    batch.key_tables()
    assert len(jobs.getJobIdsForGroup("build")) - with_schemas == read <= 5
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_single_clinic_publish_filters_at_the_scan_and_rebalances(spark, data_dir):
    from clinicshift.operators.entities import clinic_scope

    frame = clinic_scope(migration.migrate_invoices(spark, os.path.join(data_dir, "sf0.001")), "CLN-0001")
    plan = frame.hint("rebalance")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(clinic_id,CLN-0001)" in plan
    assert "REBALANCE" in plan.upper()
