"""Several servers that ingest requests into one store at the same time.

Each server opens the store for itself and commits its requests as whole
transactions.  A transaction that another server overtook is decided again
only if both hold the same ids or requests, or if departments or jobs have
changed under its hires (see ``sources.warehouse``).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headcount.plans.ingest import apply_requests
from headcount.plans.migration import seeded_warehouse
from headcount.schema import HIRED_EMPLOYEES
from headcount.sources.folder import read_dataset
from headcount.sources.warehouse import Warehouse


def serve_together(spark: SparkSession, root: str, shares: dict[str, DataFrame], name: str) -> None:
    """Let one server for each of ``shares`` apply its requests to the store under ``root``, all at once.

    ``name`` tells this piece of work from later ones: repeated after a
    failure, it applies only what is missing.  A request that several servers
    hold counts once.  A server's failure is raised when the others are done.
    """

    def serve(server: str) -> None:
        apply_requests(Warehouse(spark, root), shares[server], cross_target=False, txn=f"{name}-{server}-0", once=True)

    with ThreadPoolExecutor(max(1, len(shares))) as servers:
        for done in [servers.submit(serve, server) for server in shares]:
            done.result()


def ingest_from_several_servers_query(spark: SparkSession, folder: str) -> DataFrame:
    """The hires inserted by all servers: department and job requests go first, then hires."""
    start = seeded_warehouse(spark, folder)
    deliveries = read_dataset(spark, folder, "request_deliveries")
    servers = [r.server for r in deliveries.select("server").distinct().collect()]
    is_hire = F.col("target") == HIRED_EMPLOYEES.name
    for name, part in (("dimensions", ~is_hire), ("hires", is_hire)):
        serve_together(spark, start.root, {s: deliveries.filter(part & (F.col("server") == s)) for s in servers}, name)
    inserted = Warehouse(spark, start.root).read(HIRED_EMPLOYEES.name)
    return inserted.join(start.read(HIRED_EMPLOYEES.name).select("id"), "id", "left_anti")
