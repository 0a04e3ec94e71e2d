"""Rating event jobs: bronze to silver enrichment and the JSON lines sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beanline.operators.joins import enrich_events
from beanline.session import use_utc, work_dir
from beanline.sources import catalog, files
from beanline.sources.tables import read_table

SILVER_COLUMNS = ("event_id", "created", "event_type", "label", "customer_id", "rating", "rating_type", "store_id",
                  "item_id", "first_name", "last_name", "email", "joined")


def validate_table_names(spark: SparkSession, source: str, destination: str, customers: str) -> None:
    """Names must be non-empty and differ; the source and the customer table must exist."""
    for label, name in (("source", source), ("destination", destination), ("customers", customers)):
        if not name or not name.strip():
            raise ValueError(f"{label} table name is empty")
    if source.strip().lower() == destination.strip().lower():
        raise ValueError("source and destination tables are the same")
    for label, name in (("source", source), ("customers", customers)):
        if not spark.catalog.tableExists(name):
            raise ValueError(f"{label} table {name} does not exist")


def bronze_to_silver(spark: SparkSession, source: str, destination: str, customers: str = "common.customers",
                     mode: str = "overwrite", event_type: str = "CustomerRatingEventType") -> DataFrame:
    """Validate, enrich rating events with customer names and email, and save the silver table."""
    validate_table_names(spark, source, destination, customers)
    enriched = enrich_events(spark.table(source), spark.table(customers), event_type).select(*SILVER_COLUMNS)
    catalog.save_table(enriched, destination, mode=mode)
    return spark.table(destination)


def ratings_bronze_to_silver(spark: SparkSession, folder: str, destination: str = "silver.customer_ratings",
                             mode: str = "overwrite") -> DataFrame:
    """Register the raw tables, then build the silver table of enriched customer ratings."""
    from beanline.plans.warehouse import warehouse_bootstrap

    warehouse_bootstrap(spark, folder, replace=True)
    return bronze_to_silver(spark, "bronze.rating_events", destination, "common.customers", mode)


RATINGS_BRONZE_TO_SILVER_SQL = """
SELECT e.event_id, e.created, e.event_type, e.label, e.customer_id, e.rating, e.rating_type, e.store_id, e.item_id,
       c.first_name, c.last_name, c.email, c.created AS joined
FROM rating_events e JOIN customers c ON e.customer_id = c.customer_id
WHERE e.event_type = 'CustomerRatingEventType'
"""


def ratings_json_sink(spark: SparkSession, folder: str, single_file: bool = False) -> DataFrame:
    """Write rating events as JSON lines (one file when asked) and read them back with the table's schema."""
    use_utc(spark)
    events = read_table(spark, folder, "rating_events")
    path = work_dir(spark, "sinks", "rating_events_json")
    files.write_json_lines(events, path, mode="overwrite", single_file=single_file)
    return files.read_json_lines(spark, path, events.schema)


RATINGS_JSON_SINK_SQL = "SELECT * FROM rating_events"
