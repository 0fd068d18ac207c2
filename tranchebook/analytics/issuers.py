"""Issuer families: groups of securities connected by shared issuer names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tranchebook.functions.numbers import total, totals
from tranchebook.functions.text import plain_name
from tranchebook.operators.components import connected_components
from tranchebook.operators.joins import lookup
from tranchebook.scratch import stage


def find_issuer_families(holdings: DataFrame, attributes: DataFrame) -> DataFrame:
    """Return each security with its issuer family's lowest CUSIP, size and market value.

    Securities are related if they share an issuer name, directly or transitively. Most have a
    single name, so connected components runs on a graph of names, with edges between names of the
    same security. This graph is much smaller than the set of securities.
    """
    attribute_names = attributes.select(
        F.col("attribute_cusip").alias("cusip"), "issuer_name"
    )
    issuer_names = stage(
        holdings.select("cusip", "issuer_name", "market_value")
        .unionByName(attribute_names, allowMissingColumns=True)
        .filter(F.col("cusip").isNotNull())
        .groupBy("cusip", F.nullif(plain_name("issuer_name"), F.lit("")).alias("name"))
        .agg(*totals("market_value"))
    )
    securities = issuer_names.groupBy("cusip").agg(
        F.min("name").alias("node"), *totals("market_value")
    )
    edges = lookup(issuer_names.select("cusip", "name"), securities, ["cusip"]).select(
        "name", "node"
    )

    # A security with no issuer name forms a singleton family.
    family_keys = {
        "family_name": F.coalesce("root", "node"),
        "loner": F.when(F.col("node").isNull(), F.col("cusip")),
    }
    members = stage(
        lookup(securities, connected_components(edges), ["node"]).withColumns(
            family_keys
        )
    )
    families = members.groupBy(*family_keys).agg(
        F.min("cusip").alias("group_cusip"),
        F.count("*").alias("group_size"),
        total("market_value").alias("group_market_value"),
    )
    return lookup(
        members.select("cusip", *family_keys), families, list(family_keys)
    ).drop(*family_keys)
