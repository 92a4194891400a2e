"""DataFrame-to-DataFrame operators over the revision log, the application's
tables and the replicas' requests."""
