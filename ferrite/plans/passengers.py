"""Jobs over the ship passenger list (table ``passengers``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrite.operators import layout, tables
from ferrite.sources import read_csv_inferred, read_table


def passenger_group_means(passengers: DataFrame, sex: str = "male") -> DataFrame:
    """Mean fare per (survived, pclass) among passengers of the given sex."""
    kept = passengers.where(F.col("sex") == sex)
    return tables.group_means(kept, ["survived", "pclass"], ["fare"])


def passenger_group_means_from_csv(spark: SparkSession, path: str, sex: str = "male", **csv_options: str) -> DataFrame:
    """:func:`passenger_group_means` over a comma file with a header, types inferred."""
    return passenger_group_means(read_csv_inferred(spark, path, **csv_options), sex)


def first_class_adults(passengers: DataFrame, spread: int = 20, narrow: int = 5, min_age: float = 20.0) -> DataFrame:
    """Ids and survival of first-class passengers aged ``min_age`` or more, in ``narrow`` partitions.

    The input is spread over ``spread`` partitions and the result merged to
    ``narrow`` without a second shuffle. The filter names ``age``, which the
    output leaves out; Catalyst still pushes it below the repartition into the scan.
    """
    spread_out = layout.repartition_even(passengers, spread)
    kept = spread_out.where((F.col("pclass") == 1) & (F.col("age") >= min_age)).select("passenger_id", "survived")
    return layout.coalesce_partitions(kept, narrow)


def first_class_adults_job(spark: SparkSession, folder: str) -> DataFrame:
    """First-class passengers aged 20 or more, in 5 partitions."""
    return first_class_adults(read_table(spark, folder, "passengers"))


def survival_rate_by_class_sex_job(spark: SparkSession, folder: str) -> DataFrame:
    """Passengers, survivors, survival rate and mean age per class and sex."""
    rates = tables.rate_by_group(read_table(spark, folder, "passengers"), ["pclass", "sex"], "survived", "age")
    return rates.select(
        "pclass",
        "sex",
        F.col("rows").alias("passengers"),
        F.col("hits").alias("survivors"),
        F.col("rate").alias("survival_rate"),
        "avg_age",
    )


def survival_chances(passengers: DataFrame, folds: int = 5) -> DataFrame:
    """A chance of survival per passenger, learned from passengers of the other folds.

    The chance is a survival rate by class and sex, refined by age group and
    then by fare. An unknown age or fare is a group of its own.
    """
    age, fare = F.col("age"), F.col("fare")
    grouped = passengers.select(
        "passenger_id", "survived", "pclass", "sex",
        F.pmod("passenger_id", F.lit(folds)).alias("fold"),
        F.when(age < 14, "child").when(age < 50, "adult").when(age >= 50, "older").otherwise("unknown").alias("age_group"),
        F.when(fare < 10, "low").when(fare < 40, "middle").when(fare >= 40, "high").otherwise("unknown").alias("fare_group"),
    )
    learned = tables.rates_from_other_folds(grouped, "survived", "fold", [["pclass", "sex"], ["age_group"], ["fare_group"]])
    return learned.select("passenger_id", F.col("rate").alias("survival_chance"))


def passenger_survival_chance_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each passenger's estimated chance of survival, without having learned from that passenger."""
    return survival_chances(read_table(spark, folder, "passengers"))


PASSENGER_GROUP_MEANS_SQL = """
SELECT survived, pclass, avg(fare) AS avg_fare FROM passengers WHERE sex = 'male' GROUP BY survived, pclass
"""

FIRST_CLASS_ADULTS_SQL = """
SELECT passenger_id, survived FROM passengers WHERE pclass = 1 AND age >= 20
"""

SURVIVAL_RATE_BY_CLASS_SEX_SQL = """
SELECT pclass, sex, count(*) AS passengers, CAST(sum(CASE WHEN survived = 1 THEN 1 ELSE 0 END) AS BIGINT) AS survivors,
       sum(CASE WHEN survived = 1 THEN 1 ELSE 0 END) / count(*) AS survival_rate, avg(age) AS avg_age
FROM passengers GROUP BY pclass, sex
"""
