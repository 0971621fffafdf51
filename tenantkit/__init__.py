"""tenantkit: tenant-scale catalog, definition and deployment jobs on Spark.

The library treats a snapshot of an analytics platform tenant (workspaces,
folders, items, role assignments, shortcuts, stored definitions, repository
trees, run and status logs) as a set of tables, and answers administration and
CI/CD questions about it as Spark jobs: where every item exports to, which
items a repository deploys and how, which values of a definition are
environment specific, what the next catalog snapshot is after a change log.

Operators live in :mod:`tenantkit.operators` and take and return DataFrames.
Whole jobs over a folder of snapshot tables live in :mod:`tenantkit.plans`;
streaming jobs in :mod:`tenantkit.streaming`.
"""

__version__ = "0.1.0"
