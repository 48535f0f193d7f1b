"""The core tables under names that SQL can read, all switched to a new version at one moment.

Every run writes its tables as one new version. The named views show the version that
stands last in the list of published ones, and that list grows by a single file once all
checks have passed. Until then, and if the run stops, the views show the old set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from octetflow.plans.refresh import stage_tables
from octetflow.sources.store import Published, TableStore, new_run_id

#: The name SQL reads each table by.
SQL_NAMES = {
    "bronze_polls": "bronze_polls",
    "bronze_master": "bronze_master",
    "clean_polls": "silver_poll",
    "clean_interfaces": "dim_interface",
    "intervals": "gold_iface_interval",
}


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def switch_to(spark: SparkSession, store: TableStore, version: str, staged: dict[str, Published], database: str) -> None:
    """Make ``version`` of all tables the one that their names in ``database`` show."""
    published = store.folder("published_versions")
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("append").parquet(published)
    for name in staged:
        columns = ", ".join(_quoted(c) for c in spark.read.parquet(staged[name].path).columns)
        # The same text on every run, so replacing a view changes nothing that a reader sees.
        spark.sql(
            f"CREATE OR REPLACE VIEW {_quoted(database)}.{SQL_NAMES[name]} AS SELECT {columns} FROM parquet.{_quoted(store.folder(name))} "
            f"WHERE version = (SELECT max(version) FROM parquet.{_quoted(published)})"
        )


def publish_named_tables(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Build the core tables and publish them in ``database`` (default: the current one); returns their row counts.

    The files lie in the database's own folder, where every reader of its catalog finds them.
    """
    database = database or spark.catalog.currentDatabase()
    store = TableStore(spark, f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/interface_traffic")
    version = new_run_id()
    staged = stage_tables(spark, data_dir, store, f"version={version}")
    switch_to(spark, store, version, staged, database)
    counts = [f"SELECT '{name}' AS table_name, count(*) AS rows FROM {_quoted(database)}.{name}" for name in SQL_NAMES.values()]
    return spark.sql(" UNION ALL ".join(counts))
