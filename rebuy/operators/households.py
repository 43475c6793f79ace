"""Households, customers linked by shared addresses, and random hold-outs of whole households."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebuy.operators.clustering import connected_components
from rebuy.operators.features import valid_addresses
from rebuy.sources.sinks import stage


def shared_households(addresses: DataFrame) -> DataFrame:
    """(CUSTOMER_ID, HOUSEHOLD_ID) of all customers who share a valid address, directly or through others.

    A household is named by its smallest customer id. Each customer of an address
    is linked with the smallest one there, so links grow with the address rows,
    not with pairs of customers. Customers who share no address are not listed.
    """
    lives = valid_addresses(addresses).select("customer_id", "address_id")
    heads = lives.groupBy("address_id").agg(F.min("customer_id").alias("head"), F.count("*").alias("n")).filter("n > 1")
    links = lives.join(heads, "address_id").filter("customer_id != head").select("customer_id", "head").distinct()
    both_ways = F.explode(F.array(F.struct(F.col("customer_id").alias("src"), F.col("head").alias("dst")), F.struct(F.col("head").alias("src"), F.col("customer_id").alias("dst"))))
    edges = stage(links.select(both_ways.alias("e")).select("e.*"), "household_links")
    labels = connected_components(edges.select(F.col("src").alias("node")).distinct(), edges)
    return labels.select(F.col("node").alias("CUSTOMER_ID"), F.col("label").alias("HOUSEHOLD_ID"))


def held_out(household: str, share: float = 0.1, seed: int = 42) -> Column:
    """Whether a household is in the random ``share``; depends on its id and the seed alone."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(household)), F.lit(1_000_000)) < F.lit(round(share * 1_000_000))
