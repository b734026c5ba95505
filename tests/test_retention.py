"""Erased names: hand-worked, down to the files that are left."""

import os

import pyarrow.parquet as pq

from clinicshift.plans.migration import migrate_clients, migrate_pets
from clinicshift.plans.retention import erase_expired_clients
from clinicshift.sinks.publish import read_published, replace_partitions
from tests.conftest import demo_tables, write_exports
from tests.test_upkeep import files


def test_names_of_expired_clients_are_gone_from_every_file(spark, scratch):
    # Made up for the test: K1 of 007 was last seen in 2018, K2 has an undated invoice, K3 none, ost is recent.
    tables = demo_tables()
    tables["owners"] = [("007", "K1", "Old Ida"), ("007", "K1", None), ("007", "K2", "Ann"), ("007", "K3", "Bo"), ("ost", "K1", "Eve")]
    tables["pets"] = [("007", "T1", "K1", "Old Rex"), ("007", "T2", "K2", "Tom"), ("ost", "T1", "K1", "Kit")]
    tables["invoices"] = [("007", "1", "K1", None, 1, "2018-12-31"), ("007", "2", "K2", None, 1, None), ("007", "3", "K9", None, 1, "2001-01-01"), ("ost", "1", "K1", None, 1, "2019-01-01")]
    tables["archived_invoices"] = [("0", "007", "K2", None, 1, "2010-01-01"), ("0", "007", "K1", None, 1, "2010-01-01")]
    root, out = write_exports(spark, f"{scratch}/exports", tables), f"{scratch}/out"
    replace_partitions(migrate_clients(spark, root), f"{out}/clients")
    replace_partitions(migrate_pets(spark, root), f"{out}/pets")
    before = {t: files(f"{out}/{t}") for t in ("clients", "pets")}

    log = erase_expired_clients(spark, root, out, "2019-01-01").collect()
    assert [(r.clinic_id, r.last_invoice_date, r.client_rows, r.pet_rows) for r in log] == [("007", "2018-12-31", 2, 1)]
    names = {t: sorted(r["name"] or "" for r in read_published(spark, f"{out}/{t}", t).collect()) for t in ("clients", "pets")}
    assert names == {"clients": ["", "", "Ann", "Bo", "Eve"], "pets": ["", "Kit", "Tom"]}
    after = {t: files(f"{out}/{t}") for t in ("clients", "pets")}
    assert all(after[t]["clinic_id=ost"] == before[t]["clinic_id=ost"] for t in after)
    left = [os.path.join(folder, f) for folder, _, found in os.walk(out) for f in found if f.endswith(".parquet")]
    assert not any("Old" in (name or "") for path in left for name in pq.ParquetFile(path).read(["name"])["name"].to_pylist())

    erase_expired_clients(spark, root, out, "2019-01-01")
    assert {t: files(f"{out}/{t}") for t in after} == after
