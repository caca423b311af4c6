"""Default arguments that the built-in queries pass to their jobs."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sievehouse.runtime.scratch import (
    create_scratch_database,
    new_scratch_path,
    shared_folder,
)
from sievehouse.runtime.session import runs_on_one_machine
from sievehouse.sinks.database import (
    CatalogTable,
    DatabaseTable,
    JdbcTable,
    create_embedded_table,
)
from sievehouse.sinks.publication import Publication
from sievehouse.sinks.search_index import SearchIndex
from sievehouse.sources.streams import stream_topic

# A fixed timestamp keeps query results deterministic across runs.
LOAD_TIME = datetime(2019, 11, 5, 6, 0, 0)

log = logging.getLogger(__name__)


def create_scratch_publication(spark: SparkSession) -> Publication:
    """Create a publisher with a new scratch path and database, isolated from earlier runs."""
    database = create_scratch_database(spark)
    return Publication(
        new_scratch_path(spark, "published"),
        f"{database}.managed",
        f"{database}.external",
    )


def get_database_table(spark: SparkSession, name: str) -> DatabaseTable:
    """Return a table in the database configured by ``spark.sievehouse.jdbc.{url,user,password}``.

    If no URL is set, fall back to an embedded database on a single machine. On a cluster, fall back to a catalog
    table in the shared directory, which is reused across runs and sessions.
    """
    properties = _get_settings(spark, "jdbc")
    if "url" in properties:
        return JdbcTable(name, properties.pop("url"), properties)
    if runs_on_one_machine(spark):
        return create_embedded_table(spark, name)
    table = CatalogTable(
        f"sievehouse_{name}", f"{shared_folder(spark)}/sievehouse-tables/{name}"
    )
    log.warning(
        "spark.sievehouse.jdbc.url is not set, so the rows go to the catalog table %s.",
        table.name,
    )
    return table


def read_configured_topic(spark: SparkSession) -> DataFrame | None:
    """Read the topic set in ``spark.sievehouse.chat.topic`` as a stream, or return None if unset.

    ``spark.sievehouse.chat.servers`` lists the brokers. Other settings with the same prefix become reader options.
    """
    options = _get_settings(spark, "chat")
    return (
        stream_topic(spark, options.pop("servers"), options.pop("topic"), options)
        if "topic" in options
        else None
    )


def get_configured_index(spark: SparkSession) -> SearchIndex | None:
    """The search index ``spark.sievehouse.index.resource``, if set. Further such settings go to its connector."""
    options = _get_settings(spark, "index")
    return (
        SearchIndex(options.pop("resource"), options) if "resource" in options else None
    )


def _get_settings(spark: SparkSession, namespace: str) -> dict[str, str]:
    prefix = f"spark.sievehouse.{namespace}."
    return {
        key.removeprefix(prefix): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(prefix)
    }
