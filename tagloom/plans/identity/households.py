"""Infer households and age bands from devices shared between accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from tagloom.operators.graph import find_connected_components, propagate_labels
from tagloom.operators.joins import lookup
from tagloom.plans.profiles.accounts import accounts
from tagloom.sources.log import parse_signed_in_events
from tagloom.sources.tables import LOG_TOPIC, InputTables
from tagloom.storage.scratch import materialize


def get_device_links(tables: InputTables) -> DataFrame:
    """Return the distinct account (``uid``) and device (``mid``) pairs in signed-in events."""
    return (
        parse_signed_in_events(tables.read(LOG_TOPIC)).select("uid", "mid").distinct()
    )


def assign_households(links: DataFrame) -> DataFrame:
    """Return each account with its household's ID (the minimum ``uid``), account and device counts.

    Each device is represented by its minimum ``uid``. This yields the same connected components as
    pairing all of its accounts, but needs only one edge per link.
    """
    links = materialize(links)
    representatives = links.groupBy("mid").agg(F.min("uid").alias("keeper"))
    edges = materialize(lookup(links, representatives, "mid").select("uid", "keeper"))
    members = edges.groupBy("uid").agg(expr("count_if(uid = keeper) AS devices"))
    components = find_connected_components(edges).withColumnRenamed("node", "uid")
    assignments = members.join(components, "uid", "left").withColumn(
        "group_id", coalesce("root", "uid")
    )
    household_sizes = assignments.groupBy("group_id").agg(
        count("*").alias("account_count"), F.sum("devices").alias("device_count")
    )
    return lookup(assignments.select("uid", "group_id"), household_sizes, "group_id")


def identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into households by the devices they share, directly or transitively."""
    return assign_households(get_device_links(InputTables(spark, data_dir)))


def age_band_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each account with the youngest age band among the nearest accounts that declared one.

    Accounts are one hop apart if they share a device. Band names sort from youngest to oldest.
    """
    tables = InputTables(spark, data_dir)
    links = get_device_links(tables).toDF("node", "hub")
    seed_labels = accounts(tables).dropna().toDF("node", "label")
    return propagate_labels(links, seed_labels).toDF("uid", "hops", "band")
