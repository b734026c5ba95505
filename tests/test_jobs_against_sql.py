"""Every deterministic job against its DuckDB statement over the same exports."""

import os

import pytest

from clinicshift.plans import analytics as an
from clinicshift.plans import feeds as fd
from clinicshift.plans import migration as mg
from clinicshift.plans import publishing as pb
from clinicshift.plans import quality as ql
from clinicshift.plans import repair as re
from clinicshift.plans import reporting as rp
from clinicshift.plans import run as rn
from clinicshift.plans import validation as vd

from tests.sqlcheck import compare

JOBS = [
    (rn.migration_run, rn.RUN_ROWS_WRITTEN_SQL),
    (mg.migrate_invoices, mg.MIGRATED_INVOICES_SQL),
    (mg.migrate_clients, mg.MIGRATED_CLIENTS_SQL),
    (mg.migrate_pets, mg.MIGRATED_PETS_SQL),
    (mg.migrate_payments, mg.MIGRATED_PAYMENTS_SQL),
    (pb.publish_clinic_batch, pb.CLINIC_BATCH_ROWS_SQL),
    (pb.publish_clinic_table, pb.PUBLISHED_TWO_CLINICS_SQL),
    (pb.audit_export, pb.AUDIT_SNAPSHOT_SQL),
    (fd.read_staged_export, fd.STAGED_INVOICES_SQL),
    (fd.feed_canonical, fd.CANONICAL_FEED_SQL),
    (fd.feed_major_units, fd.MAJOR_UNITS_FEED_SQL),
    (fd.feed_renamed, fd.RENAMED_FEED_SQL),
    (fd.feed_nested, fd.NESTED_FEED_SQL),
    (fd.feed_credit_flag, fd.CREDIT_FLAG_FEED_SQL),
    (fd.feed_with_archive, fd.FEED_WITH_ARCHIVE_SQL),
    (mg.migrate_invoices_with_archive, mg.MIGRATED_INVOICES_WITH_ARCHIVE_SQL),
    (fd.payments_of_clinic, fd.CLINIC_PAYMENTS_SQL),
    (mg.stable_ids, mg.STABLE_IDS_SQL),
    (mg.latest_active_vets, mg.LATEST_ACTIVE_VETS_SQL),
    (mg.invoices_with_vet_names, mg.INVOICES_WITH_VET_NAMES_SQL),
    (mg.invoices_with_clinic_names, mg.INVOICES_WITH_CLINIC_NAMES_SQL),
    (vd.missing_ids, vd.MISSING_ID_FINDINGS_SQL),
    (vd.duplicate_ids, vd.DUPLICATE_ID_FINDINGS_SQL),
    (vd.orphan_references, vd.ORPHAN_FINDINGS_SQL),
    (vd.batch_findings, vd.BATCH_FINDINGS_SQL),
    (vd.findings_summary, vd.FINDINGS_SUMMARY_SQL),
    (ql.feed_agreement, ql.FEED_DISAGREEMENTS_SQL),
    (ql.archive_overlap, ql.ARCHIVE_OVERLAP_SQL),
    (ql.clinic_dimension_check, ql.CLINIC_DIMENSION_PROBLEMS_SQL),
    (ql.exact_duplicate_rows, ql.EXACT_DUPLICATE_ROWS_SQL),
    (ql.suspicious_source_keys, ql.SUSPICIOUS_KEYS_SQL),
    (ql.vet_history_anomalies, ql.VET_HISTORY_ANOMALIES_SQL),
    (vd.id_isolation_check, vd.ID_COLLISIONS_SQL),
    (rp.source_profile, rp.SOURCE_PROFILE_SQL),
    (rp.entity_inventory, rp.ENTITY_INVENTORY_SQL),
    (rp.invoice_coverage, rp.INVOICE_COVERAGE_SQL),
    (rp.reconcile_total, rp.GRAND_TOTAL_SQL),
    (rp.reconcile_by_clinic, rp.TOTAL_BY_CLINIC_SQL),
    (rp.reconcile_counts, rp.COUNT_BY_CLINIC_SQL),
    (rp.inventory_head, rp.INVENTORY_HEAD_SQL),
    (rp.coverage_head, rp.COVERAGE_HEAD_SQL),
    (rp.feed_vs_target_reconciliation, rp.FEED_VS_TARGET_SQL),
    (pb.publish_all_clinics, pb.ALL_CLINICS_ROWS_SQL),
    (pb.published_readback_check, pb.PUBLISHED_READBACK_SQL),
    (rp.reconcile_payments_by_clinic, rp.PAYMENTS_BY_CLINIC_SQL),
    (an.invoice_settlement, an.INVOICE_SETTLEMENT_SQL),
    (an.clinic_scorecard, an.CLINIC_SCORECARD_SQL),
    (rp.source_profile_by_clinic, rp.SOURCE_PROFILE_BY_CLINIC_SQL),
    (an.monthly_totals_by_clinic, an.MONTHLY_TOTALS_SQL),
    (an.vet_workload, an.VET_WORKLOAD_SQL),
    (an.top_clients_by_spend, an.TOP_CLIENTS_SQL),
    (mg.migrate_all_sources, mg.ALL_SOURCES_INVOICES_SQL),
    (ql.vet_directory_current, ql.VET_DIRECTORY_CURRENT_SQL),
    (an.payment_orphans_by_archive, an.PAYMENT_ORPHANS_BY_ARCHIVE_SQL),
    (ql.invoice_key_conflicts, ql.INVOICE_KEY_CONFLICTS_SQL),
    (ql.pet_orphan_causes, ql.PET_ORPHAN_CAUSES_SQL),
    (ql.invoice_orphan_causes, ql.INVOICE_ORPHAN_CAUSES_SQL),
    (ql.payment_orphan_causes, ql.PAYMENT_ORPHAN_CAUSES_SQL),
    (ql.required_value_check, ql.REQUIRED_VALUE_CHECK_SQL),
    (re.repair_references, re.REFERENCE_REPAIRS_SQL),
    (vd.findings_by_source, vd.FINDINGS_BY_SOURCE_SQL),
    (an.clinic_month_settlement, an.MONTH_SETTLEMENT_SQL),
    (an.client_open_items, an.OPEN_ITEMS_SQL),
    (an.invoice_totals_cube, an.TOTALS_CUBE_SQL),
    (an.vet_at_invoice_date, an.VET_AT_INVOICE_DATE_SQL),
]

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_job_matches_sql(spark, data_dir, folder, job, sql):
    root = os.path.join(data_dir, folder)
    assert compare(job(spark, root), root, sql) == []
