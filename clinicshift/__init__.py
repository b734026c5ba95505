"""clinicshift: consolidate multi-tenant veterinary billing exports with Spark.

Five differently shaped invoice exports are normalised to one invoice input,
every record gets a deterministic clinic-scoped identifier, invoices are
enriched from a versioned vet directory, and the batch is profiled,
reconciled, validated and published one clinic partition at a time.

Everything is expressed with built-in DataFrame operations so Catalyst can
prune, push down and plan the work; nothing row-by-row runs in Python.
"""

SOURCES = (
    "vet_system_one",
    "vet_system_two",
    "vet_system_three",
    "vet_system_four",
    "vet_system_five",
)

ENTITIES = ("clients", "pets", "invoices", "payments")
