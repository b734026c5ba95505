"""Migration with repaired references."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from clinicshift.operators.repairs import reference_repairs, relinked
from clinicshift.plans.batch import map_batch
from clinicshift.plans.sql_text import folded_key
from clinicshift.sinks.publish import publish_all_clinics
from clinicshift.sinks.scratch import fresh_folder, written
from clinicshift.sources.exports import load_export
from clinicshift.sources.feeds import load_feed

# (child export, key column, parent export)
REFERENCES = (("pets", "client_id", "owners"), ("invoices", "client_id", "owners"), ("payments", "invoice_id", "invoices"))


def repair_references(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Migrate source one with references relinked that differ from their
    parent's key only by case or surrounding white space.

    Publishes the four target tables of all clinics under ``out_root`` and
    returns the log of broken references that have a candidate; those with
    several candidates are listed without a repair and stay as they are."""
    exports = {name: load_export(spark, root, name) for name in ("owners", "pets", "payments", "vets")}
    exports["invoices"] = load_feed(spark, root, "vet_system_one")
    found = [reference_repairs(exports[child], exports[parent], key, child) for child, key, parent in REFERENCES]
    log = written(reduce(DataFrame.unionByName, found), "repairs")
    for child, key, _ in REFERENCES:
        exports[child] = relinked(exports[child], log.where(log["entity"] == child), key)
    batch = map_batch(exports, exports["invoices"], "vet_system_one")
    publish_all_clinics(batch.tables(), out_root or fresh_folder(spark, "repaired"))
    return log


def _repairs_sql(child: str, key: str, parent: str) -> str:
    return f"""SELECT '{child}' AS entity, g.clinic_id, g.given_key, count(*) AS candidates,
  CASE WHEN count(*) = 1 THEN min(p.{key}) END AS repaired_key, any_value(g.child_rows) AS child_rows
FROM (SELECT clinic_id, {key} AS given_key, count(*) AS child_rows FROM {child} GROUP BY ALL) g
JOIN (SELECT DISTINCT clinic_id, {key} FROM {parent}) p
  ON p.clinic_id = g.clinic_id AND {folded_key(f'p.{key}')} = {folded_key('g.given_key')} AND {folded_key('g.given_key')} <> ''
WHERE NOT EXISTS (SELECT 1 FROM {parent} q WHERE q.clinic_id = g.clinic_id AND q.{key} = g.given_key)
GROUP BY g.clinic_id, g.given_key"""


REFERENCE_REPAIRS_SQL = " UNION ALL ".join(_repairs_sql(*reference) for reference in REFERENCES)
