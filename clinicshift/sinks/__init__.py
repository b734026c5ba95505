"""Writing migrated tables: clinic partitions, batches and audit snapshots."""
