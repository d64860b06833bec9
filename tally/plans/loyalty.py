"""Loyalty cards filled in by hand at the counter (``counter_cards``), and whose they are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.fuzzy import closest_names
from tally.plans.tables import SHOPPERS, load


def five_digits(zipcode: str) -> Column:
    """A zip code's first five characters, with leading zeros that were lost; NULL if it is empty."""
    trimmed = F.trim(zipcode)
    return F.when(trimmed != "", F.lpad(F.substring(trimmed, 1, 5), 5, "0"))


def whole_name(first: str, last: str) -> Column:
    """First and last name in lower case without surrounding spaces; NULL if either is missing."""
    return F.concat(F.lower(F.trim(first)), F.lit(" "), F.lower(F.trim(last)))


def counter_card_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer behind each loyalty card: same zip code, and a name with at most two slips.

    A card whose nearest name belongs to several customers is ambiguous and names none of them.
    """
    cards = load(spark, data_dir, "counter_cards").select(
        "card_id", five_digits("zipcode").alias("block"), whole_name("first_name", "last_name").alias("name")
    )
    customers = load(spark, data_dir, SHOPPERS).select(
        F.col("customer_id").alias("person_id"),
        five_digits("customer_zipcode").alias("block"),
        whole_name("customer_fname", "customer_lname").alias("name"),
    )
    status = F.expr("CASE WHEN n_people = 1 THEN 'matched' WHEN n_people > 1 THEN 'ambiguous' ELSE 'unknown' END")
    return cards.join(closest_names(cards, customers), ["block", "name"], "left").select(
        "card_id", F.when(F.col("n_people") == 1, F.col("person_id")).alias("customer_id"), "distance", status.alias("status")
    )
