"""Ready-made plans: the named reports over a folder of tables, and the batch jobs."""
