"""A classifier trained with Spark ML on features built by joins and aggregates.

Delivery delay: will an order be delivered after its promised date, from what is known at
purchase (promised lead time, calendar position, payment roll-up, customer state)?

Features are assembled with DataFrame operations (payments rolled up per order
before joining), then a
``Pipeline`` of ``StringIndexer``/``OneHotEncoder``/``VectorAssembler`` and
``LogisticRegression`` trains on a deterministic hash split of the key, so a
rerun trains on the same rows. The job returns the held-out rows with label,
prediction and probability; ``evaluate`` summarises them.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from bazaar.functions import days_between
from bazaar.operators.marts import order_payment_rollup

HOLDOUT_BUCKETS = 5  # one in five keys is held out


def split_by_key(df: DataFrame, key: str, buckets: int = HOLDOUT_BUCKETS):
    """Deterministic train / held-out split on a hash of the key."""
    b = F.pmod(F.xxhash64(key), F.lit(buckets))
    return df.where(b != 0), df.where(b == 0)


def _fit_and_score(df: DataFrame, key: str, categorical, numeric, max_iter: int = 50, match_rate: bool = False) -> DataFrame:
    """Fit on the training keys and score the held-out ones; ``match_rate`` predicts the event as often as it happens."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}__idx", handleInvalid="keep") for c in categorical]
    encoder = OneHotEncoder(inputCols=[f"{c}__idx" for c in categorical],
                            outputCols=[f"{c}__vec" for c in categorical], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}__vec" for c in categorical] + list(numeric),
                                outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(labelCol="label", featuresCol="features", maxIter=max_iter, regParam=0.01)
    # Indexing, fitting and scoring each read the features; checkpointing them once to the
    # shared folder keeps the joins that build them from running again for every pass.
    train, held_out = split_by_key(df.checkpoint(eager=True), key)
    model = Pipeline(stages=[*indexers, encoder, assembler, lr]).fit(train)
    scored = model.transform(held_out)
    threshold = 0.5
    if match_rate:  # few rows of a rare event reach a probability of one half
        share = train.agg(F.avg("label")).first()[0] or 0.0
        threshold = model.transform(train).select(F.percentile_approx(
            vector_to_array("probability")[1], F.lit(1 - share), 10_000)).first()[0]
    return scored.select(key, F.col("label").cast("int").alias("label"),
                         (vector_to_array("probability")[1] > F.lit(threshold)).cast("int").alias("prediction"),
                         vector_to_array("probability")[1].alias("probability"))


def delivery_delay_features(stg_orders: DataFrame, stg_customers: DataFrame,
                            stg_payments: DataFrame) -> DataFrame:
    """Delivered orders with purchase-time features and the label 'delivered after the promise'."""
    rollup = order_payment_rollup(stg_payments).select(
        "order_id", "total_payment_amount", "total_payment_methods", "max_installments", "payment_type_primary")
    orders = stg_orders.where(F.col("order_delivered_customer_date").isNotNull())
    purchase = F.col("order_purchase_timestamp")
    return (orders.join(rollup, "order_id", "left")
            .join(stg_customers.select("customer_id", "customer_state"), "customer_id", "left")
            .select("order_id",
                    (days_between("order_estimated_delivery_date", "order_delivered_customer_date") > 0)
                    .cast("double").alias("label"),
                    days_between(purchase, "order_estimated_delivery_date").cast("double").alias("promised_days"),
                    F.month(purchase).cast("double").alias("purchase_month"),
                    F.dayofweek(purchase).cast("double").alias("purchase_weekday"),
                    F.hour(purchase).cast("double").alias("purchase_hour"),
                    F.coalesce(F.col("total_payment_amount").cast("double"), F.lit(0.0)).alias("amount"),
                    F.coalesce(F.col("total_payment_methods").cast("double"), F.lit(0.0)).alias("n_payments"),
                    F.coalesce(F.col("max_installments").cast("double"), F.lit(0.0)).alias("installments"),
                    F.coalesce("payment_type_primary", F.lit("none")).alias("payment_type"),
                    F.coalesce("customer_state", F.lit("none")).alias("state")))


def delivery_delay_model(stg_orders: DataFrame, stg_customers: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """Held-out delivered orders with the predicted chance of arriving after the promised date."""
    features = delivery_delay_features(stg_orders, stg_customers, stg_payments)
    return _fit_and_score(features, "order_id", ["payment_type", "state"],
                          ["promised_days", "purchase_month", "purchase_weekday", "purchase_hour",
                           "amount", "n_payments", "installments"], match_rate=True)


def evaluate(scored: DataFrame) -> DataFrame:
    """Held-out size, accuracy, majority-class accuracy and area under the ROC curve."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(
        scored.withColumn("label", F.col("label").cast("double")))
    stats = scored.agg(F.count(F.lit(1)).alias("n"), F.avg((F.col("label") == F.col("prediction")).cast("double"))
                       .alias("accuracy"), F.avg("label").alias("positive_rate"))
    return stats.select("n", "accuracy", F.greatest("positive_rate", 1 - F.col("positive_rate"))
                        .alias("majority_accuracy"), F.lit(auc).alias("auc"))
