"""End-to-end pipeline from CSV files to gold, for a source that only sends full exports."""

from __future__ import annotations

from datetime import date

from tillhouse.plans.daily.job import DailyRefresh
from tillhouse.plans.raw import bootstrap, handover
from tillhouse.sources.deliveries import Delivery
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.landing import Landing

LANDING_DIR = "_landing"


def load_to_gold(
    warehouse: Warehouse, delivery: Delivery, run_date: date
) -> tuple[dict[str, str], DailyRefresh]:
    """Load a delivery, ingest the loaded tables into bronze, and refresh every layer, quarantining invalid rows.

    The refresh runs even if a table fails to load, since other tables may have changes. Returns each
    raw table's load status and the completed refresh. Reruns are idempotent: no table's rows change.
    """
    landing = Landing(warehouse.spark, warehouse.path(LANDING_DIR))
    statuses = bootstrap.load_delivery(warehouse, delivery)
    handover.ingest_raw_to_bronze(
        warehouse,
        landing,
        run_date,
        [name for name in statuses if statuses[name] == bootstrap.LOADED],
    )
    refresh = DailyRefresh(
        warehouse, landing, run_date, quarantine_bad_rows=True, always_from_wide=True
    )
    refresh.run()
    return statuses, refresh
