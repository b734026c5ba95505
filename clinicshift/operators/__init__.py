"""DataFrame-to-DataFrame operators of the migration."""
