"""Pure DataFrame-to-DataFrame operators. None of them writes; the jobs in :mod:`opsflow.plans` do."""
