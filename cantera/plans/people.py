"""Person-level analytics: candidate duplicate clusters and customer segments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cantera.functions import xml as X
from cantera.operators.components import component_sizes, connected_components
from cantera.plans.orders import orders_with_revenue


def normal_email(col):
    """Trimmed (any Unicode white space) and lower-cased email address; NULL when empty."""
    return F.nullif(F.lower(F.regexp_replace(col, r"(?U)^\s+|\s+$", "")), F.lit(""))


def normal_phone(col):
    """Digits only; NULL when no digit is left."""
    return F.nullif(F.regexp_replace(col, r"[^0-9]", ""), F.lit(""))


def person_match_components(persons: DataFrame, emails: DataFrame, phones: DataFrame) -> DataFrame:
    """Persons sharing a normalised email or phone, grouped transitively into components."""
    e = emails.select(F.col("BusinessEntityID").alias("id"), F.concat(F.lit("e:"), normal_email(F.col("EmailAddress"))).alias("value"))
    p = phones.select(F.col("BusinessEntityID").alias("id"), F.concat(F.lit("p:"), normal_phone(F.col("PhoneNumber"))).alias("value"))
    nodes = persons.select(F.col("BusinessEntityID").alias("id"))
    edges = e.unionByName(p).where(F.col("value").isNotNull()).join(nodes, "id", "left_semi")
    comps = component_sizes(connected_components(nodes, edges))
    return comps.select(F.col("id").alias("BusinessEntityID"), "component", F.col("size").cast("bigint"))


# Ordinal position of each yearly income band of the survey.
INCOME_BANDS = ["0-25000", "25001-50000", "50001-75000", "75001-100000", "greater than 100000"]


def customer_features(persons: DataFrame, buyers: DataFrame, headers: DataFrame, details: DataFrame) -> DataFrame:
    """One row per individual customer (an account with a person): survey and purchase features."""
    doc = F.col("Demographics")
    survey = persons.select(F.col("BusinessEntityID").alias("PersonID"),
                            X.parse_strings(doc, X.PERSON_SURVEY.elements).alias("_x"), X.root_name("Demographics").alias("_root"))
    survey = survey.select("PersonID", *X.shred(F.col("_x"), F.col("_root"), X.PERSON_SURVEY))
    income = F.array_position(F.array(*[F.lit(b) for b in INCOME_BANDS]), F.col("IngresoAnual"))
    o = orders_with_revenue(headers, details, ["CustomerID"])
    per_customer = o.groupBy("CustomerID").agg(F.count(F.lit(1)).alias("orders"),
                                               F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"))
    acct = buyers.where(F.col("PersonID").isNotNull()).select("CustomerID", "PersonID")
    j = acct.join(survey, "PersonID", "left").join(per_customer, "CustomerID", "left")
    return j.select(
        "CustomerID", "PersonID",
        F.when(income > 0, income).cast("double").alias("income_band"),
        F.col("TotalHijos").cast("double").alias("children"),
        F.col("NumeroCarros").cast("double").alias("cars"),
        F.col("DuenoCasa").cast("double").alias("home_owner"),
        F.col("TotalComprasYTD").cast("double").alias("purchase_ytd"),
        F.coalesce("orders", F.lit(0)).cast("double").alias("orders"),
        F.log1p(F.coalesce(F.col("revenue").cast("double"), F.lit(0.0))).alias("log_revenue"))


FEATURES = ["income_band", "children", "cars", "home_owner", "purchase_ytd", "orders", "log_revenue"]


def customer_segments(persons: DataFrame, buyers: DataFrame, headers: DataFrame, details: DataFrame,
                      k: int = 5, seed: int = 7) -> DataFrame:
    """k-means segments of individual customers on standardised, median-imputed features.

    Uses Spark ML (distributed Lloyd iterations with k-means|| initialisation); returns one row
    per customer with its segment and its distance to the segment centre.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    feats = customer_features(persons, buyers, headers, details)
    imputed = [f"{c}_i" for c in FEATURES]
    pipe = Pipeline(stages=[
        Imputer(inputCols=FEATURES, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="segment", k=k, seed=seed),
    ])
    model = pipe.fit(feats)
    centres = model.stages[-1].clusterCenters()
    out = model.transform(feats)
    centre_arr = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    vec = vector_to_array("_features")
    dist = F.sqrt(F.aggregate(
        F.zip_with(vec, F.element_at(centre_arr, F.col("segment") + 1), lambda a, b: (a - b) * (a - b)),
        F.lit(0.0), lambda acc, x: acc + x))
    return out.select("CustomerID", "PersonID", F.col("segment").cast("bigint"), dist.alias("distance"),
                      *[F.col(c) for c in FEATURES])
