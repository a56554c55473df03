"""Identity resolution queries over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from lossbook.identity.linkage import link_records
from lossbook.identity.names import identity_clusters, near_matches
from lossbook.operators.reshape import union_all
from lossbook.sources.tables import Tables


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster re-keyed customer ids by transitive matches on name and registration date."""
    return identity_clusters(Tables(spark, data_dir).customers)


def customer_name_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return id pairs with the same country and registration date and names within one edit."""
    return near_matches(Tables(spark, data_dir).customers)


def customer_probabilistic_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each distinct record in the extract and the feed to its likely customer entity."""
    tables = Tables(spark, data_dir)
    return link_records(union_all([tables.customers, tables.customer_updates]))
