"""Money by calendar month: what is still owed to buyers, what falls due, and whether the books agree.

Rows are summed to a bounded number of (month, ...) groups before anything is spread over months, so
no order or payment is repeated for every month it counts in.
"""

from pyspark.sql import DataFrame, Window, functions as F

from bazaar.functions import month_start
from bazaar.operators.marts import revenue_payments

MONEY = "decimal(22,2)"
#: Installment counts that a plan is made for; others are paid at once.
MAX_INSTALLMENTS = 24


def undelivered_revenue_by_month(stg_orders: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """For the end of every month from the first to the last purchase: open orders, those overdue, and the revenue they hold.

    An order is open from its purchase month until the month before its delivery, and overdue from the month of its
    promised date on; 'canceled' orders never are. Each order becomes an opening and a closing
    entry, and running sums over the gap-free months give the balances.
    """
    revenue = revenue_payments(stg_payments).groupBy("order_id").agg(F.sum("payment_value").alias("revenue"))
    orders = stg_orders.select(
        "order_id", month_start("order_purchase_timestamp").alias("opened"), month_start("order_delivered_customer_date").alias("closed"),
        F.greatest(month_start("order_purchase_timestamp"), month_start("order_estimated_delivery_date")).alias("late_from"),
        F.coalesce(F.col("order_status") == "canceled", F.lit(False)).alias("canceled"))
    axis = orders.agg(F.min("opened").alias("a"), F.max("opened").alias("b")).where("a is not null").select(
        F.explode(F.sequence("a", "b", F.expr("interval 1 month"))).alias("position_month"))
    groups = (orders.where("not canceled and (closed is null or closed > opened)").join(revenue, "order_id", "left")
              .groupBy("opened", "late_from", "closed").agg(F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("revenue")))

    def entry(month: str, sign: int, opened: bool, when: str = "true"):
        n = F.col("n") * sign
        return F.when(F.expr(when), F.struct(
            F.col(month).alias("position_month"), (n if opened else F.lit(0)).cast("long").alias("n_open"), (F.lit(0) if opened else n).cast("long").alias("n_overdue"),
            (F.coalesce("revenue", F.lit(0)) * (sign if opened else 0)).cast("decimal(32,2)").alias("open_revenue")))

    late = "late_from is not null and (closed is null or closed > late_from)"
    entries = groups.select(F.explode(F.array(
        entry("opened", 1, True), entry("closed", -1, True, "closed is not null"),
        entry("late_from", 1, False, late), entry("closed", -1, False, f"closed is not null and {late}"))).alias("entry")).where("entry is not null").select("entry.*")
    sums = ["n_open", "n_overdue", "open_revenue"]
    monthly = entries.groupBy("position_month").agg(*[F.sum(c).alias(c) for c in sums])
    # One row per calendar month, so this window needs no key.
    so_far = Window.orderBy("position_month").rowsBetween(Window.unboundedPreceding, 0)
    return (axis.join(monthly, "position_month", "left")
            .select("position_month", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast(MONEY if c == "open_revenue" else "long").alias(c) for c in sums]))


def installment_cash_schedule(stg_orders: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """Installments and money that fall due in each month, and the part that comes from orders of earlier months.

    A payment is cut into equal installments of whole cents, the cents left over going to the
    first, which falls due in the purchase month. Over all months the amounts due equal the revenue.
    """
    k = F.coalesce(F.when(F.col("payment_installments").between(1, MAX_INSTALLMENTS), F.col("payment_installments")), F.lit(1)).cast("long")
    cents = (F.col("payment_value") * 100).cast("long")
    per_order = revenue_payments(stg_payments).groupBy("order_id", k.alias("k")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.call_function("div", cents, k)).alias("each"), F.sum(cents % k).alias("rest"))
    months = stg_orders.select("order_id", month_start("order_purchase_timestamp").alias("order_month"))
    plans = per_order.join(months, "order_id").groupBy("order_month", "k").agg(*[F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("n", "each", "rest")])
    due = plans.select("*", F.explode(F.sequence(F.lit(0), (F.col("k") - 1).cast("int"))).alias("i"))
    amount = F.col("each") + F.when(F.col("i") == 0, F.col("rest")).otherwise(0)
    money = lambda total: (F.coalesce(total, F.lit(0)).cast("decimal(30,0)") / 100).cast(MONEY)
    return due.groupBy(F.add_months(F.col("order_month").cast("date"), F.col("i")).cast("timestamp_ntz").alias("due_month")).agg(
        F.sum("n").cast("long").alias("n_installments"), money(F.sum(amount)).alias("due_amount"),
        money(F.sum(F.when(F.col("i") > 0, F.col("each")))).alias("carried_amount"))


def month_close_reconciliation(raw_orders: DataFrame, stg_payments: DataFrame, fct_orders: DataFrame, fct_monthly_revenue: DataFrame) -> DataFrame:
    """Compare the published marts with the payments as received, month by month.

    Payments of no known order stand in the row without a month. Each source adds rows to one
    table that is summed by month: a full outer comparison in which NULL equals NULL, and a month that only a mart holds shows too.
    """
    v = F.col("payment_value")
    per_order = stg_payments.withColumn("counts", F.col("is_payment_value_valid") & (v > 0)).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_payments"), F.sum(v).alias("paid_amount"), F.sum(F.when(F.col("counts"), v)).alias("revenue_amount"))
    months = raw_orders.select("order_id", month_start("order_purchase_timestamp").alias("order_month"))
    amounts = ["paid_amount", "revenue_amount", "order_mart_amount", "revenue_mart_amount"]
    sources = [
        months.select("order_month").distinct(),
        per_order.join(months, "order_id", "left").select("order_month", "n_payments", "paid_amount", "revenue_amount"),
        fct_orders.select(month_start("order_purchase_timestamp").alias("order_month"), F.col("total_payment_amount").alias("order_mart_amount")),
        fct_monthly_revenue.select("order_month", F.col("total_revenue").alias("revenue_mart_amount")),
    ]
    rows = sources[0]
    for source in sources[1:]:
        rows = rows.unionByName(source, allowMissingColumns=True)
    sums = rows.groupBy("order_month").agg(
        F.coalesce(F.sum("n_payments"), F.lit(0)).alias("n_payments"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast(MONEY).alias(c) for c in amounts])
    return sums.withColumn("balanced", (F.col("paid_amount") == F.col("order_mart_amount")) & (F.col("revenue_amount") == F.col("revenue_mart_amount")))
