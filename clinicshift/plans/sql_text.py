"""DuckDB SQL fragments that restate the migration independently.

They are used to cross-check the Spark jobs: the same exports registered as
views under their table names, queried with plain SQL.  The fragments build
the query constants that sit beside each job.
"""

from __future__ import annotations

# Hex digit -> RFC 4122 variant digit, as in the Spark expression.
_HEX = "0123456789abcdef"
_VARIANT = "89ab89ab89ab89ab"


def utf16_len(expr: str) -> str:
    """UTF-16 code units: code points plus one per supplementary character."""
    return f"(length({expr}) + length(regexp_replace({expr}, '[\\x{{0}}-\\x{{FFFF}}]', '', 'g')))"


def _part(expr: str) -> str:
    return f"CAST({utf16_len(expr)} AS VARCHAR) || ':' || {expr}"


def _literal(text: str) -> str:
    return f"'{len(text.encode('utf-16-be')) // 2}:{text}'"


def uuid_of(digest: str) -> str:
    return (
        f"substr({digest}, 1, 8) || '-' || substr({digest}, 9, 4) || '-3' || substr({digest}, 14, 3) || '-' || "
        f"translate(substr({digest}, 17, 1), '{_HEX}', '{_VARIANT}') || substr({digest}, 18, 3) || '-' || "
        f"substr({digest}, 21, 12)"
    )


def stable_id(source: str, clinic_expr: str, kind: str, value_expr: str) -> str:
    """SQL for ID(kind, value) of a literal source and kind."""
    digest = f"md5({_literal(source)} || {_part(clinic_expr)} || {_literal(kind)} || {_part(value_expr)})"
    return uuid_of(digest)


def stable_id_dynamic_kind(source: str, clinic_expr: str, kind_expr: str, value_expr: str) -> str:
    digest = f"md5({_literal(source)} || {_part(clinic_expr)} || {_part(kind_expr)} || {_part(value_expr)})"
    return uuid_of(digest)


# Unicode white space, as a character class.
WHITESPACE = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def folded_key(expr: str) -> str:
    """A key without white space at either end, in lower case."""
    return f"lower(regexp_replace({expr}, '\\A{WHITESPACE}+|{WHITESPACE}+\\z', '', 'g'))"


# Latest version per vet: greatest updated_at (null lowest), then revision;
# exact ties go to the active version, then the greater name.
VET_TOP_CTE = """vet_top AS (
  SELECT vet_id, name, active, updated_at, revision, versions FROM (
    SELECT *, count(*) OVER (PARTITION BY vet_id) AS versions,
           row_number() OVER (PARTITION BY vet_id ORDER BY updated_at DESC NULLS LAST, revision DESC NULLS LAST,
                                                       active DESC NULLS LAST, name DESC NULLS LAST) AS rn
    FROM vets) WHERE rn = 1),
vet_active AS (SELECT vet_id, name AS vet_name FROM vet_top WHERE active)"""

# Canonical invoice input of each source layout.
FEED_SELECT = {
    "vet_system_one": "SELECT clinic_id, invoice_id, client_id, vet_id, amount_cents, invoice_date FROM invoices",
    "vet_system_two": (
        "SELECT clinic AS clinic_id, document AS invoice_id, owner AS client_id, clinician AS vet_id, "
        "CAST(CAST(gross AS DECIMAL(18,2)) * 100 AS BIGINT) AS amount_cents, issued AS invoice_date FROM gross_sales"
    ),
    "vet_system_three": (
        "SELECT site AS clinic_id, reference AS invoice_id, account AS client_id, staff AS vet_id, "
        "minor_units AS amount_cents, date AS invoice_date FROM ledger"
    ),
    "vet_system_four": (
        "SELECT location.id AS clinic_id, id AS invoice_id, customer.id AS client_id, vet_id, "
        "total.cents AS amount_cents, date AS invoice_date FROM nested_invoices"
    ),
    "vet_system_five": (
        "SELECT branch AS clinic_id, number AS invoice_id, customer AS client_id, vet_id, "
        "CASE WHEN is_credit THEN -cents ELSE cents END AS amount_cents, date AS invoice_date FROM charges"
    ),
}

ARCHIVE_SELECT = (
    "SELECT clinic_id, invoice_id, client_id, vet_id, amount_cents, invoice_date FROM archived_invoices"
)


def target_invoices(source: str, feed_sql: str) -> str:
    """SELECT of target invoices from a feed query (needs vet_active)."""
    return f"""SELECT {stable_id(source, 'f.clinic_id', 'invoice', 'f.invoice_id')} AS id,
       '{source}' AS source, f.clinic_id, f.invoice_id AS source_id,
       {stable_id(source, 'f.clinic_id', 'client', 'f.client_id')} AS client_id,
       va.vet_name, f.amount_cents, f.invoice_date
FROM ({feed_sql}) f LEFT JOIN vet_active va ON f.vet_id = va.vet_id"""


S1 = "vet_system_one"

def batch_ctes(source: str) -> str:
    """The four target tables of one source, as CTEs."""
    return f"""{VET_TOP_CTE},
t_clients AS (SELECT {stable_id(source, 'clinic_id', 'client', 'client_id')} AS id, clinic_id, name FROM owners),
t_pets AS (SELECT {stable_id(source, 'clinic_id', 'pet', 'pet_id')} AS id, clinic_id,
                  {stable_id(source, 'clinic_id', 'client', 'client_id')} AS client_id, name FROM pets),
t_invoices AS ({target_invoices(source, FEED_SELECT[source])}),
t_payments AS (SELECT {stable_id(source, 'clinic_id', 'payment', 'payment_id')} AS id, clinic_id,
                      {stable_id(source, 'clinic_id', 'invoice', 'invoice_id')} AS invoice_id, amount_cents FROM payments)"""


BATCH_CTES = batch_ctes(S1)


def _dup(entity: str) -> str:
    return (
        f"SELECT '{entity}' AS entity, clinic_id, id AS record_id, 'duplicate_id' AS code FROM t_{entity} "
        f"WHERE id IN (SELECT id FROM t_{entity} WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)"
    )


def _missing(entity: str) -> str:
    return (
        f"SELECT '{entity}' AS entity, clinic_id, id AS record_id, 'missing_id' AS code FROM t_{entity} "
        f"WHERE id IS NULL OR length(trim(id, ' ')) = 0"
    )


def _orphan(child: str, key: str, parent: str) -> str:
    return (
        f"SELECT '{child}' AS entity, c.clinic_id, c.id AS record_id, 'unresolved_{key}' AS code FROM t_{child} c "
        f"WHERE NOT EXISTS (SELECT 1 FROM t_{parent} p WHERE p.id = c.{key} AND p.clinic_id = c.clinic_id)"
    )


ENTITY_NAMES = ("clients", "pets", "invoices", "payments")
DUPLICATE_FINDINGS = " UNION ALL ".join(_dup(e) for e in ENTITY_NAMES)
MISSING_FINDINGS = " UNION ALL ".join(_missing(e) for e in ENTITY_NAMES)
ORPHAN_FINDINGS = " UNION ALL ".join(
    _orphan(c, k, p) for c, k, p in (("pets", "client_id", "clients"), ("invoices", "client_id", "clients"),
                                      ("payments", "invoice_id", "invoices"))
)
ALL_FINDINGS = f"{DUPLICATE_FINDINGS} UNION ALL {MISSING_FINDINGS} UNION ALL {ORPHAN_FINDINGS}"
