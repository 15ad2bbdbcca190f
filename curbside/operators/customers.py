"""Customer analytics: visits, identities, churn propensity and behaviour clusters."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.components import connected_components
from curbside.functions.keys import LOAD_TS
from curbside.functions.literals import clock_seconds, date_lit

VISIT_GAP_SECONDS = 120 * 60


def customer_visit_sessions(orders: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Group each customer's orders into visits; a gap over ``gap_seconds`` starts a new one.

    Windows run per customer and day, so even a customer with a large share
    of all orders is split into day-sized groups; what crosses midnight (the
    previous order before a day's first, the visit still open at a day's
    start) is carried by a second window over one row per customer and day.
    """
    o = orders.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "order_id", "truck_id", "order_total",
        F.col("order_timestamp").alias("ts"), F.to_date("order_timestamp").alias("day"),
    )
    o = o.withColumn("_sec", clock_seconds(F.col("ts")))
    sec = F.col("_sec")
    days = Window.partitionBy("customer_id").orderBy("day")
    daily = o.groupBy("customer_id", "day").agg(F.max("_sec").alias("_day_last"))
    daily = daily.withColumn("_prev_day_last", F.lag("_day_last").over(days))
    in_day = Window.partitionBy("customer_id", "day").orderBy("_sec", "order_id")
    o = o.join(daily.select("customer_id", "day", "_prev_day_last"), ["customer_id", "day"])
    prev = F.coalesce(F.lag("_sec").over(in_day), F.col("_prev_day_last"))
    o = o.withColumn("_new", prev.isNull() | (sec - prev > gap_seconds))
    running = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    o = o.withColumn("_start_in_day", F.max(F.when(F.col("_new"), sec)).over(running))
    starts = o.groupBy("customer_id", "day").agg(F.max("_start_in_day").alias("_day_start"))
    carried = starts.withColumn(
        "_carried", F.max("_day_start").over(days.rowsBetween(Window.unboundedPreceding, -1))
    )
    o = o.join(carried.select("customer_id", "day", "_carried"), ["customer_id", "day"])
    o = o.withColumn("_visit", F.coalesce("_start_in_day", "_carried"))
    return o.groupBy("customer_id", "_visit").agg(
        F.min("ts").alias("visit_start"),
        F.max("ts").alias("visit_end"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_total").cast("decimal(20,2)").alias("spend"),
        F.count_distinct("truck_id").alias("trucks"),
    ).drop("_visit")


def _contact_edges(members: DataFrame, min_phone_digits: int = 7) -> DataFrame:
    digits = F.length(F.regexp_replace(F.coalesce("phone_number", F.lit("")), "[^0-9]", ""))
    email = members.where(F.col("email").isNotNull()).select(
        "customer_id", F.concat(F.lit("e:"), "email").alias("contact")
    )
    phone = members.where(F.col("phone_number").isNotNull() & (digits >= min_phone_digits)).select(
        "customer_id", F.concat(F.lit("p:"), "phone_number").alias("contact")
    )
    return email.unionByName(phone).distinct()


def customer_identity_resolution(members: DataFrame) -> DataFrame:
    """Connected components of members linked by a shared e-mail or phone.

    Each contact links all its members to the smallest of them, which connects the
    same members as links between all pairs would.
    """
    contacts = _contact_edges(members)
    first = contacts.groupBy("contact").agg(F.min("customer_id").alias("first"))
    links = contacts.join(first, "contact").where("customer_id <> first").select("customer_id", "first")
    found = connected_components(links).select(F.col("node").alias("customer_id"), "component")
    labels = members.select("customer_id").distinct().join(found, "customer_id", "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("identity_id"))
    sizes = labels.groupBy("identity_id").agg(F.count(F.lit(1)).alias("identity_size"))
    return labels.join(sizes, "identity_id").select("customer_id", "identity_id", "identity_size")


def churn_features(orders: DataFrame, members: DataFrame, cutoff: dt.date) -> DataFrame:
    """One row per customer with an order before ``cutoff``: behaviour up to the cutoff."""
    cut = date_lit(cutoff)
    before = orders.where(
        F.col("customer_id").isNotNull() & (F.to_date("order_timestamp") < cut)
    ).select(
        "customer_id", "order_total", "order_channel", "meal_period", "discount_percentage",
        F.to_date("order_timestamp").alias("d"),
    )
    n = F.count(F.lit(1))
    feats = before.groupBy("customer_id").agg(
        F.datediff(cut, F.max("d")).alias("recency_days"),
        n.alias("frequency"),
        F.sum("order_total").cast("double").alias("monetary"),
        F.datediff(cut, F.min("d")).alias("tenure_days"),
        F.count_if(F.col("d") >= F.date_sub(cut, 30)).alias("orders_30d"),
        F.count_if(F.col("d") >= F.date_sub(cut, 90)).alias("orders_90d"),
        F.sum(F.when(F.col("d") >= F.date_sub(cut, 90), F.col("order_total")).otherwise(0))
        .cast("double").alias("spend_90d"),
        (F.count_if(F.col("order_channel") == "Mobile App") / n).alias("mobile_share"),
        (F.count_if(F.col("meal_period") == "Lunch") / n).alias("lunch_share"),
        (F.count_if(F.col("discount_percentage") > 0) / n).alias("discount_share"),
    )
    feats = feats.withColumn("avg_order_value", F.col("monetary") / F.col("frequency")).withColumn(
        "mean_gap_days",
        F.when(F.col("frequency") > 1, F.col("tenure_days") / (F.col("frequency") - 1)).otherwise(
            F.lit(0.0)
        ),
    )
    profile = members.select(
        "customer_id",
        F.datediff(cut, "sign_up_date").alias("days_since_signup"),
        "children_count",
    )
    return feats.join(profile, "customer_id", "left").fillna(0, subset=["days_since_signup",
                                                                        "children_count"])


def churn_labels(orders: DataFrame, cutoff: dt.date, as_of: dt.date) -> DataFrame:
    """Customers with an order from ``cutoff`` up to ``as_of`` (they did not churn)."""
    d = F.to_date("order_timestamp")
    return (
        orders.where(F.col("customer_id").isNotNull() & (d >= date_lit(cutoff)) & (d <= date_lit(as_of)))
        .select("customer_id")
        .distinct()
        .withColumn("_returned", F.lit(True))
    )


def held_out(customer_id: Column) -> Column:
    """Customers kept out of training for evaluation."""
    return (customer_id % 5) == 0


# Behaviour measures the churn model reads, each on a log scale.
CHURN_MODEL_FEATURES = [
    "recency_days", "frequency", "orders_90d", "tenure_days", "mean_gap_days", "orders_30d",
]


def train_churn_model(training: DataFrame, reg_param: float = 0.05) -> PipelineModel:
    """Regularised logistic regression on standardised log1p behaviour features.

    The whole pipeline (log transform, scaling, model) is one saved object,
    so scoring applies exactly the training-time preparation.
    """
    logs = ", ".join(
        f"log1p(greatest(CAST({c} AS DOUBLE), 0.0)) AS _log_{c}" for c in CHURN_MODEL_FEATURES
    )
    prepare = SQLTransformer(statement=f"SELECT *, {logs} FROM __THIS__")
    assembler = VectorAssembler(
        inputCols=[f"_log_{c}" for c in CHURN_MODEL_FEATURES], outputCol="_raw_features",
        handleInvalid="keep",
    )
    scaler = StandardScaler(inputCol="_raw_features", outputCol="features", withMean=True,
                            withStd=True)
    model = LogisticRegression(labelCol="churned", featuresCol="features", regParam=reg_param)
    return Pipeline(stages=[prepare, assembler, scaler, model]).fit(training)


def score_churn(model: PipelineModel, population: DataFrame) -> DataFrame:
    scored = model.transform(population)
    p = vector_to_array("probability")[1]
    return scored.select(
        "customer_id",
        p.alias("churn_probability"),
        (p >= 0.5).alias("predicted_churn"),
        held_out(F.col("customer_id")).alias("held_out"),
    )


def churn_population(orders: DataFrame, members: DataFrame, as_of: dt.date, horizon_days: int = 90):
    """Features and churn label of every customer ordering before the cutoff."""
    cutoff = as_of - dt.timedelta(days=horizon_days)
    feats = churn_features(orders, members, cutoff)
    labels = churn_labels(orders, cutoff, as_of)
    return feats.join(labels, "customer_id", "left").withColumn(
        "churned", F.col("_returned").isNull().cast("double")
    ).drop("_returned")


def area_under_roc(scores: DataFrame, label_col: str = "churned") -> float:
    """Area under the ROC curve of ``churn_probability`` against the label."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    return BinaryClassificationEvaluator(
        rawPredictionCol="churn_probability", labelCol=label_col, metricName="areaUnderROC"
    ).evaluate(scores)


CLUSTER_FEATURES = [
    "total_spent", "total_orders", "days_since_last_order", "avg_order_value", "mobile_share",
    "lunch_share", "discount_share", "breakfast_share", "dinner_share",
]


def behaviour_features(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Spend, frequency, recency, channel and meal-time habits per loyalty customer."""
    n = F.count(F.lit(1))
    habits = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        (F.count_if(F.col("meal_period") == "Breakfast") / n).alias("breakfast_share"),
        (F.count_if(F.col("meal_period") == "Dinner") / n).alias("dinner_share"),
    )
    base = history.select(
        "customer_id",
        F.col("total_spent").cast("double").alias("total_spent"),
        F.col("total_orders").cast("double").alias("total_orders"),
        F.col("days_since_last_order").cast("double").alias("days_since_last_order"),
        "avg_order_value",
        (F.col("mobile_orders") / F.col("total_orders")).alias("mobile_share"),
        (F.col("lunch_orders") / F.col("total_orders")).alias("lunch_share"),
        (F.col("discounted_orders") / F.col("total_orders")).alias("discount_share"),
    )
    return base.join(habits, "customer_id", "inner")


def customer_behaviour_clusters(features: DataFrame, k: int = 5, seed: int = 23) -> DataFrame:
    """K-means segments on standardised behaviour features, with distance to the centre."""
    assembler = VectorAssembler(inputCols=CLUSTER_FEATURES, outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster_id")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(features)
    out = model.transform(features)
    centres = model.stages[-1].clusterCenters()
    centre_lists = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    diff = F.zip_with(vector_to_array("features"), centre_lists[F.col("cluster_id")],
                      lambda a, b: (a - b) * (a - b))
    return out.select(
        "customer_id",
        F.col("cluster_id").cast("int").alias("cluster_id"),
        F.sqrt(F.aggregate(diff, F.lit(0.0), lambda acc, x: acc + x)).alias("distance_to_centre"),
        *CLUSTER_FEATURES,
    )


def merged_member_records(identities: DataFrame, members: DataFrame, orders: DataFrame) -> DataFrame:
    """One profile per person: the newest known value of each detail, and all orders.

    ``identities`` maps every ``customer_id`` to its ``identity_id``. Records are compared
    by load, then by smaller customer id.
    """
    known = members.join(identities.select("customer_id", "identity_id"), "customer_id")
    age = F.struct(F.col(LOAD_TS), -F.col("customer_id"))

    def newest(column: str, usable: Column | None = None) -> Column:
        value = F.col(column)
        there = value.isNotNull() & (F.trim(value.cast("string")) != "")
        there = there & usable if usable is not None else there
        return F.max_by(value, F.when(there, age)).alias(column)

    profiles = known.groupBy("identity_id").agg(
        F.count(F.lit(1)).alias("member_count"), newest("customer_name", F.col("has_complete_name")),
        *[newest(c) for c in ("email", "phone_number", "birthday_date", "city_name", "country_name")],
        F.min("sign_up_date").alias("first_sign_up_date"),
    )
    # One row per customer before customers are gathered into people.
    spent = orders.where("customer_id is not null").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("order_total").alias("_spent"),
        F.max(F.to_date("order_timestamp")).alias("_last"))
    totals = spent.join(identities, "customer_id").groupBy("identity_id").agg(
        F.sum("_orders").alias("_orders"), F.sum("_spent").alias("_spent"), F.max("_last").alias("last_order_date"))
    return profiles.join(totals, "identity_id", "left").select(
        *profiles.columns, F.coalesce("_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce("_spent", F.lit(0)).cast("decimal(20,2)").alias("total_spent"), "last_order_date")


def signup_funnel(members: DataFrame, orders: DataFrame, as_of: dt.date, steps: int = 5) -> DataFrame:
    """Per sign-up month, how many members reach each of their first ``steps`` orders, and how soon."""
    signed = members.where(F.col("sign_up_date") <= date_lit(as_of)).select(
        "customer_id", "sign_up_date", F.trunc("sign_up_date", "month").alias("signup_month"))
    bought = orders.where("customer_id is not null").select("customer_id", "order_id", "order_timestamp")
    bought = bought.join(signed, "customer_id").where(F.to_date("order_timestamp") >= F.col("sign_up_date"))
    in_time = Window.partitionBy("customer_id").orderBy("order_timestamp", "order_id")
    reached = bought.withColumn("step", F.row_number().over(in_time)).where(F.col("step") <= steps).select(
        "signup_month", "step", F.datediff(F.to_date("order_timestamp"), "sign_up_date").alias("_days"))
    reached = reached.unionByName(signed.select("signup_month", F.lit(0).alias("step"), F.lit(0).alias("_days")))
    counted = reached.groupBy("signup_month", "step", "_days").agg(F.count(F.lit(1)).alias("_n")).groupBy(
        "signup_month", "step").agg(F.sum("_n").alias("members"), F.percentile("_days", 0.5, F.col("_n")).alias("median_days"))
    grid = signed.select("signup_month").distinct().withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(steps))))
    filled = grid.join(counted, ["signup_month", "step"], "left").withColumn("members", F.coalesce("members", F.lit(0)).cast("bigint"))
    month = Window.partitionBy("signup_month").orderBy("step")
    before = F.lag("members").over(month)
    return filled.select(
        "signup_month", "step", "members",
        (F.col("members") / F.first("members").over(month)).alias("share_of_signups"),
        F.when(before > 0, F.col("members") / F.nullif(before, F.lit(0))).alias("step_conversion"), "median_days")
