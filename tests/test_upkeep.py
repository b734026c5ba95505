"""Upkeep of a published invoice table: only what changed is touched."""

import os
from collections import Counter

from pyspark.sql import functions as F

from clinicshift.operators.entities import map_invoices
from clinicshift.plans import upkeep
from clinicshift.plans.migration import migrate_invoices, migrate_invoices_with_archive
from clinicshift.sinks.publish import read_published, replace_partitions
from clinicshift.sources.exports import load_export
from clinicshift.sources.feeds import load_feed
from clinicshift.sources.schemas import INVOICE_INPUT, TARGET_SCHEMAS
from tests.conftest import demo_tables, write_exports


def files(table):
    """Data files and their times of change by partition folder."""
    found = {}
    for folder, _, names in os.walk(table):
        own = {(n, os.stat(os.path.join(folder, n)).st_mtime_ns) for n in names if n.endswith(".parquet")}
        if own:
            found[os.path.basename(folder)] = own
    return found


def rows(frame):
    return Counter(map(tuple, frame.collect()))


def published(spark, table):
    return rows(read_published(spark, table, "invoices"))


def test_new_vet_names_reach_only_clinics_that_use_them(spark, scratch):
    # Made up for the test: V1 is renamed and V2 retires in 2024; one invoice is there twice,
    # and once more with V1's namesake V8, who keeps the name.
    tables = demo_tables()
    tables["vets"] = [("V1", "Blum", True, "2020-01-01", 1), ("V1", "Blum-Roth", True, "2024-05-01", 2), ("V8", "Blum", True, None, 1),
                      ("V2", "Lee", True, "2020-01-01", 1), ("V2", "Lee", False, "2024-06-01", 2), ("V3", "Lund", True, "2024-01-01", 1)]
    tables["invoices"] = [("007", "R-1", "K1", "V1", 5, "2019-01-01")] * 2 + [("007", "R-1", "K1", "V8", 5, "2019-01-01"), ("007", "R-2", "K1", "V2", 7, None),
                          ("ost", "R-1", "K1", "V8", 9, None), ("west", "R-1", "K1", "V3", 9, None), ("west", "R-2", "K1", None, 9, None)]
    root, table = write_exports(spark, f"{scratch}/exports", tables), f"{scratch}/table"
    earlier = load_export(spark, root, "vets").where("updated_at IS NULL OR updated_at <= '2023-12-31'")
    replace_partitions(map_invoices(load_feed(spark, root, "vet_system_one"), earlier, "vet_system_one"), table)
    before = files(table)

    counts = rows(upkeep.refresh_vet_names(spark, root, table, "2023-12-31"))
    assert counts == Counter({("007", 4, 0, 1, 2): 1, ("ost", 1, 0, 0, 0): 1, ("west", 2, 1, 0, 0): 1})
    after = files(table)
    assert after["clinic_id=ost"] == before["clinic_id=ost"]
    assert after["clinic_id=007"] != before["clinic_id=007"] and after["clinic_id=west"] != before["clinic_id=west"]
    assert published(spark, table) == rows(migrate_invoices(spark, root))
    names = Counter(r.vet_name for r in read_published(spark, table, "invoices").where("clinic_id = '007'").collect())
    assert names == Counter({"Blum-Roth": 2, "Blum": 1, None: 1})

    upkeep.refresh_vet_names(spark, root, table, "2023-12-31").collect()
    assert published(spark, table) == rows(migrate_invoices(spark, root))


def test_a_repeated_backfill_adds_nothing(spark, scratch):
    # Made up for the test: current rows repeat, one archived row equals a current one, "new" has archived rows only.
    tables = demo_tables()
    tables["invoices"] = tables["invoices"] + [("007", "R-1", "K1", "UNKNOWN", 12050, "2019-03-02")]
    tables["archived_invoices"] = [("R-0", "007", "K2", "V1", 2500, "2012-05-05")] * 2 + [("R-1", "007", "K1", "UNKNOWN", 12050, "2019-03-02"), ("R-9", "new", "K2", None, 1, None)]
    root, table = write_exports(spark, f"{scratch}/exports", tables), f"{scratch}/table"
    replace_partitions(migrate_invoices(spark, root), table)
    before = files(table)

    expected = Counter({("007", 6, 3, 9, 17149 + 12050 * 2 + 5000): 1, ("new", 0, 1, 1, 1): 1, ("ost", 2, 0, 2, 800000150): 1})
    assert rows(upkeep.backfill_archive(spark, root, table)) == expected
    first = files(table)
    assert first["clinic_id=ost"] == before["clinic_id=ost"] and before["clinic_id=007"] < first["clinic_id=007"]
    assert published(spark, table) == rows(migrate_invoices_with_archive(spark, root))

    assert rows(upkeep.backfill_archive(spark, root, table)) == expected
    assert files(table) == first


def test_a_backfill_cut_short_is_completed(spark, demo_root, scratch):
    table = f"{scratch}/table"
    replace_partitions(migrate_invoices(spark, demo_root), table)
    upkeep.append_rows(migrate_invoices_with_archive(spark, demo_root).where("source_id = 'R-0'").withColumn("vet_name", F.lit("an earlier name")), table)
    upkeep.backfill_archive(spark, demo_root, table)
    assert sum(published(spark, table).values()) == 8


def test_table_follows_a_newer_export(spark, scratch):
    # Made up for the test: the clinic "we st/1 %" closes, "new" opens and "ost" stays as it is.
    tables, closed = demo_tables(), "we st/1 %"
    root, table, synced = write_exports(spark, f"{scratch}/exports", tables), f"{scratch}/table", f"{scratch}/synced"
    earlier = [("007", "R-1", "K1", "V1", 5, None)] * 2 + [("007", "R-3", "K2", "V2", -4999, "2020-02-29"), (closed, "R-1", "K1", "V1", 3, None)]
    earlier += [row for row in tables["invoices"] if row[0] == "ost"]
    vets = load_export(spark, root, "vets")
    upkeep.publish_export(spark.createDataFrame(earlier, INVOICE_INPUT), vets, table, synced)
    before = files(table)

    changes = rows(upkeep.sync_published_invoices(spark, root, table, synced))
    assert changes == Counter([
        ("007", "R-1", "changed", 2, 1, 10, 12050), ("007", "R-2", "added", 0, 2, 0, 10098),
        ("007", "R-4", "added", 0, 1, 0, 0), (closed, "R-1", "removed", 1, 0, 3, 0),
    ])
    assert published(spark, table) == rows(migrate_invoices(spark, root))
    after = files(table)
    assert after["clinic_id=ost"] == before["clinic_id=ost"] and after["clinic_id=007"] != before["clinic_id=007"]
    assert rows(upkeep.sync_published_invoices(spark, root, table, synced)) == Counter() and files(table) == after


def test_only_rows_near_a_change_are_compared(spark):
    # Made-up invoices.
    frame = spark.createDataFrame([(f"i{n}", "s", "007", str(n), "c", None, n, None) for n in range(50)], TARGET_SCHEMAS["invoices"])
    changes = frame.where("amount_cents < 2").withColumn("new_name", F.lit("Dr. Lee"))
    renamed = upkeep.with_new_names(frame, changes, frame.limit(0))
    missing = upkeep.missing_rows(changes.drop("new_name"), frame, frame.limit(0), ["id", "amount_cents"])
    for result in (renamed, missing):
        assert "getbit" in result._jdf.queryExecution().optimizedPlan().toString()
    assert {r.id for r in renamed.where("vet_name = 'Dr. Lee'").collect()} == {"i0", "i1"}
    assert (renamed.count(), missing.count()) == (50, 0)
