"""Business reports over the stored warehouse.

Every report pre-aggregates facts on their own keys before joining dimensions, so
joins see one row per product, order, user or period rather than one per fact row.
Windows without a partition only ever run over such aggregates (weeks, device types,
months). Percentages and rounded means use the exact integer rounding of
:mod:`cartwheel.functions.numeric`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.calendar import date_id, event_day, report_week, report_year
from cartwheel.functions.numeric import pct, round_ratio
from cartwheel.plans.warehouse import Warehouse
from cartwheel.sources.storage import stage_table

MONEY_SUM = "decimal(38,6)"


# ---------------------------------------------------------------- sellers


def units_by_version(wh: Warehouse) -> DataFrame:
    """Units sold per product version with sales: product_id, sku, valid_from, product_name, units_sold."""
    units = (
        wh.fact_sales.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("quantity").cast("long").alias("units_sold"))
    )
    prod = wh.dim_product.select("product_id", "sku", "valid_from", F.col("name").alias("product_name"))
    return units.join(prod, "product_id").select("product_id", "sku", "valid_from", "product_name", "units_sold")


def best_sellers(wh: Warehouse, n: int | None = 50) -> DataFrame:
    """Product versions by units sold, most first (NULL counts as most); top ``n`` or all."""
    ordered = units_by_version(wh).orderBy(F.col("units_sold").desc_nulls_first(), F.col("product_id"))
    return ordered.limit(n) if n is not None else ordered


def worst_sellers(wh: Warehouse, n: int = 50) -> DataFrame:
    """Product versions that sold, fewest units first (NULL last); top ``n``."""
    return units_by_version(wh).orderBy(F.col("units_sold").asc_nulls_last(), F.col("product_id")).limit(n)


def _sales_by_product(wh: Warehouse, *by: str) -> DataFrame:
    s = wh.fact_sales.filter(F.col("product_id").isNotNull())
    if any(c in ("year", "month") for c in by):
        s = s.join(wh.dim_date.select("date_id", "year", "month"), "date_id")
    return s.groupBy(*by, "product_id").agg(
        F.sum("quantity").alias("units_sold"), F.sum("amount").alias("revenue")
    )


def _with_category(per_product: DataFrame, wh: Warehouse) -> DataFrame:
    prod = wh.dim_product.select("product_id", "category_id").filter(F.col("category_id").isNotNull())
    cat = wh.dim_category.select("category_id", F.col("name").alias("category_name"))
    return per_product.join(prod, "product_id").join(cat, "category_id")


def sales_by_category(wh: Warehouse) -> DataFrame:
    """Units and revenue per category, highest revenue first (NULL first)."""
    g = _with_category(_sales_by_product(wh), wh).groupBy("category_id", "category_name").agg(
        F.sum("units_sold").cast("long").alias("units_sold"),
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
    )
    return g.orderBy(F.col("revenue").desc_nulls_first(), F.col("category_name"))


def top_categories_by_month(wh: Warehouse, n: int = 5) -> DataFrame:
    """Top ``n`` categories by revenue per month, ties kept, with their share of the month.

    Rank and share are taken per month number, so the same month of different years
    is ranked together; the share is of all categories before the cut.
    """
    g = _with_category(_sales_by_product(wh, "year", "month"), wh).groupBy(
        "year", "month", "category_id", "category_name"
    ).agg(
        F.sum("units_sold").cast("long").alias("units_sold"),
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
    )
    by_month = Window.partitionBy("month")
    ranked = g.select(
        "*",
        F.rank().over(by_month.orderBy(F.col("revenue").desc_nulls_first())).cast("int").alias("rank"),
        pct(F.col("revenue"), F.sum("revenue").over(by_month), scale=6).alias("revenue_pct"),
    )
    return ranked.filter(F.col("rank") <= n).orderBy("year", "month", "rank", "category_name")


# ---------------------------------------------------------------- abandoned products


def _abandoned(wh: Warehouse, period: tuple[str, ...], periods: DataFrame | None) -> DataFrame:
    carts = wh.fact_events.filter((F.col("event_type") == "add_to_cart") & F.col("product_id").isNotNull())
    sales = wh.fact_sales.filter(F.col("product_id").isNotNull())
    if periods is not None:
        carts = carts.join(periods, "date_id")
        sales = sales.join(periods, "date_id")
    added = carts.groupBy(*period, "product_id").agg(F.count(F.lit(1)).alias("added"))
    bought = sales.groupBy(*period, "product_id").agg(F.sum("quantity").alias("purchased"))
    names = wh.dim_product.select("product_id", "name")
    out = (
        added.join(bought, [*period, "product_id"], "left")
        .join(names, "product_id")
        .select(
            *period,
            "product_id",
            "name",
            F.col("added").cast("long").alias("added"),
            F.coalesce(F.col("purchased"), F.lit(0)).cast("long").alias("purchased"),
        )
        .withColumn("abandoned", F.col("added") - F.col("purchased"))
    )
    return out.filter(F.col("abandoned") > 0)


def abandoned_products(wh: Warehouse) -> DataFrame:
    """Cart rows minus units sold per product version, positive only, most abandoned first."""
    return _abandoned(wh, (), None).orderBy(F.col("abandoned").desc(), "product_id")


def _ranked_abandoned(wh: Warehouse, period: tuple[str, str], periods: DataFrame, n: int) -> DataFrame:
    a = _abandoned(wh, period, periods)
    ranked = a.withColumn(
        "rank", F.rank().over(Window.partitionBy(*period).orderBy(F.col("abandoned").desc())).cast("int")
    )
    prev = F.lag("rank").over(Window.partitionBy("product_id").orderBy(*period))
    ranked = ranked.withColumn("rank_delta", (prev - F.col("rank")).cast("int"))
    return ranked.filter(F.col("rank") <= n).orderBy(*period, "rank", "product_id")


def abandoned_products_monthly(wh: Warehouse, n: int = 10) -> DataFrame:
    """Each month's top ``n`` abandoned products with rank movement since the product's previous ranked month."""
    months = wh.dim_date.select("date_id", "year", "month")
    return _ranked_abandoned(wh, ("year", "month"), months, n)


def abandoned_products_weekly(wh: Warehouse, n: int = 10) -> DataFrame:
    """Each report week's top ``n`` abandoned products with rank movement since the previous ranked week."""
    return _ranked_abandoned(wh, ("year", "week"), wh.week_calendar, n)


# ---------------------------------------------------------------- tickets


def order_totals(wh: Warehouse, *by: str) -> DataFrame:
    return wh.fact_sales.groupBy(*by, "order_id").agg(F.sum("amount").alias("total"))


def average_ticket(wh: Warehouse) -> DataFrame:
    """Mean order total over all orders, unrounded."""
    return order_totals(wh).agg(F.avg("total").cast("double").alias("avg_ticket"))


def weekly_ticket_trend(wh: Warehouse) -> DataFrame:
    """Weekly mean of (day, order) totals with previous week, 3-week moving average and change.

    Lag and moving average count rows, so missing weeks are skipped; they use the
    already rounded weekly values.
    """
    t = order_totals(wh, "date_id").join(wh.week_calendar, "date_id")
    weekly = t.groupBy("year", "week").agg(
        round_ratio(F.sum("total"), F.count("total"), digits=2, scale=6).alias("avg_ticket")
    )
    w = Window.orderBy("year", "week")
    frame = w.rowsBetween(-2, 0)
    prev = F.lag("avg_ticket").over(w)
    out = weekly.select(
        "year",
        "week",
        "avg_ticket",
        prev.alias("prev_ticket"),
        round_ratio(F.sum("avg_ticket").over(frame), F.count("avg_ticket").over(frame), digits=2, scale=2).alias("moving_avg_3"),
    )
    out = out.withColumn("delta", (F.col("avg_ticket") - F.col("prev_ticket")).cast("decimal(38,2)"))
    out = out.withColumn(
        "delta_pct",
        F.when(F.col("prev_ticket") > 0, pct(F.col("avg_ticket") - F.col("prev_ticket"), F.col("prev_ticket"), scale=2)),
    )
    return out.select(
        "year", "week",
        *[F.col(c).cast("decimal(38,2)").alias(c) for c in ("avg_ticket", "prev_ticket", "moving_avg_3", "delta", "delta_pct")],
    ).orderBy("year", "week")


def ticket_by_source(wh: Warehouse) -> DataFrame:
    """Mean order total per traffic source seen on events carrying the order id, 2 decimals."""
    totals = order_totals(wh)
    sources = (
        wh.stg_events.filter(F.col("transaction_id").isNotNull())
        .select(F.col("transaction_id").alias("order_id"), "source")
        .distinct()
    )
    g = totals.join(sources, "order_id").groupBy("source").agg(
        round_ratio(F.sum("total"), F.count("total"), digits=2, scale=6).alias("avg_ticket")
    )
    return g.orderBy(F.col("avg_ticket").desc_nulls_first(), F.col("source").asc_nulls_first())


# ---------------------------------------------------------------- bought together


def _order_names(wh: Warehouse) -> DataFrame:
    """The product names of every order, with the number of different products of that name (``products``)."""
    sold = wh.fact_sales.filter(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    named = sold.join(wh.dim_product.select("product_id", "name"), "product_id").filter("order_id IS NOT NULL AND name IS NOT NULL")
    return named.groupBy("order_id", "name").agg(F.count(F.lit(1)).alias("products"))


def _pair_counts(names: DataFrame) -> DataFrame:
    """Number of orders that hold both names of each pair; a name pairs with itself where an order has two such products."""
    a = names.select("order_id", F.col("name").alias("product_a"), "products")
    b = names.select("order_id", F.col("name").alias("product_b"))
    pairs = a.join(b, "order_id").filter("product_a < product_b OR product_a = product_b AND products > 1")
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))


def _largest_needed_order(sized: DataFrame, least: int) -> int:
    """The order size up to which every pair of ``least`` orders or more shows in some order.

    It is the size of the ``least``-th largest order of a name, for the name where that is largest: beyond it, no
    name stands in ``least`` orders, so no pair does.
    """
    by_size = sized.groupBy("name", "size").agg(F.count(F.lit(1)).alias("n"))
    larger = Window.partitionBy("name").orderBy(F.desc("size"))
    reached = by_size.withColumn("n", F.sum("n").over(larger)).filter(F.col("n") >= least)
    return reached.agg(F.max("size")).first()[0] or 0


def bought_together(wh: Warehouse, n: int = 20) -> DataFrame:
    """Product-name pairs bought together in the most orders (distinct orders per pair); products without a name don't count.

    An order id shared by very many purchases holds so many names that their pairs can't be formed. But they need
    not be: the most sold names alone show how many orders the n-th best pair has at least. Pairs are formed only in orders
    small enough that no pair of so many orders stands in larger ones alone; the larger orders then
    add to the pairs found.
    """
    names = stage_table(_order_names(wh), "order_names")
    ordered = [F.col("orders_together").desc(), "product_a", "product_b"]
    often = names.groupBy("name").count().orderBy(F.desc("count"), "name").limit(2 * n).select("name")
    known = _pair_counts(names.join(F.broadcast(often), "name", "left_semi")).orderBy(*ordered).limit(n)
    found, least = known.agg(F.count(F.lit(1)), F.min("orders_together")).first()
    sized = names.join(names.groupBy("order_id").agg(F.sum("products").alias("size")), "order_id")
    cut = _largest_needed_order(sized, least if found == n else 1)
    pairs = _pair_counts(sized.filter(F.col("size") <= cut))
    large = sized.filter(F.col("size") > cut).select("order_id", "name", "products")
    a, b = (large.select("order_id", F.col("name").alias(f"product_{x}"), F.col("products").alias(f"products_{x}")) for x in "ab")
    more = pairs.join(a, "product_a").join(b, ["order_id", "product_b"]).filter("product_a < product_b OR products_a > 1")
    more = more.select("product_a", "product_b", F.lit(1).cast("long").alias("orders_together"))
    return pairs.unionByName(more).groupBy("product_a", "product_b").agg(F.sum("orders_together").alias("orders_together")).orderBy(*ordered).limit(n)


# ---------------------------------------------------------------- conversion


def buyer_ids(wh: Warehouse) -> DataFrame:
    """Distinct user ids with at least one sales line."""
    return wh.fact_sales.filter(F.col("user_id").isNotNull()).select("user_id").distinct()


def conversion_by_source(wh: Warehouse) -> DataFrame:
    """Visitors, buyers and conversion per traffic source (a buyer counts under every source it used)."""
    visits = wh.stg_events.filter(F.col("user_pseudo_id").isNotNull()).select("user_pseudo_id", "source").distinct()
    buyers = (
        buyer_ids(wh).join(wh.dim_user.select("user_id", "user_key"), "user_id")
        .select(F.col("user_key").alias("user_pseudo_id"), F.lit(True).alias("_buyer"))
    )
    v = visits.join(buyers, "user_pseudo_id", "left")
    g = v.groupBy("source").agg(
        F.count(F.lit(1)).alias("visitors"),
        F.count(F.when(F.col("_buyer") & F.col("source").isNotNull(), F.lit(1))).alias("buyers"),
    )
    g = g.withColumn("conversion_pct", pct(F.col("buyers"), F.col("visitors")))
    return g.select("source", "visitors", "buyers", "conversion_pct").orderBy(
        F.col("conversion_pct").desc_nulls_first(), F.col("source").asc_nulls_first()
    )


def weekly_conversion(wh: Warehouse) -> DataFrame:
    """Weekly visitors with a known country, weekly buyers, and their ratio (can exceed 100)."""
    weeks = wh.week_calendar
    located = wh.dim_user.filter(F.col("country").isNotNull()).select("user_id")
    visitors = (
        wh.fact_events.filter(F.col("user_id").isNotNull())
        .select("date_id", "user_id")
        .join(weeks, "date_id")
        .select("year", "week", "user_id")
        .distinct()
        .join(located, "user_id")
        .groupBy("year", "week")
        .agg(F.count(F.lit(1)).alias("visitors"))
    )
    buyers = (
        wh.fact_sales.filter(F.col("user_id").isNotNull())
        .select("date_id", "user_id")
        .join(weeks, "date_id")
        .groupBy("year", "week")
        .agg(F.count_distinct("user_id").alias("buyers"))
    )
    g = visitors.join(buyers, ["year", "week"], "full")
    g = g.select(
        "year",
        "week",
        F.coalesce("visitors", F.lit(0)).cast("long").alias("visitors"),
        F.coalesce("buyers", F.lit(0)).cast("long").alias("buyers"),
    )
    return g.withColumn("conversion_pct", pct(F.col("buyers"), F.col("visitors")))


def country_conversion(wh: Warehouse) -> DataFrame:
    """All-time visitors (users with a country) and buyers per country."""
    users = wh.dim_user.filter(F.col("country").isNotNull()).select("user_id", "country")
    flagged = users.join(buyer_ids(wh).withColumn("_buyer", F.lit(1)), "user_id", "left")
    return flagged.groupBy("country").agg(
        F.count(F.lit(1)).alias("visitors"),
        F.count("_buyer").alias("buyers"),
    )


def conversion_by_country(wh: Warehouse) -> DataFrame:
    """Users and buyers per country; total_sales counts buying users."""
    g = country_conversion(wh)
    return g.select(
        "country",
        "visitors",
        "buyers",
        F.col("buyers").alias("total_sales"),
        pct(F.col("buyers"), F.col("visitors")).alias("conversion_pct"),
    ).orderBy(F.col("total_sales").desc(), "country")


MAX_MONTHS = 100_000


def observed_months(wh: Warehouse) -> list[tuple[int, int]]:
    """Distinct (year, month) of the date dimension; a calendar-bounded list brought to the Spark driver."""
    rows = wh.dim_date.select("year", "month").distinct().limit(MAX_MONTHS + 1).collect()
    if len(rows) > MAX_MONTHS:
        raise ValueError("too many months in the date dimension")
    return sorted((r["year"], r["month"]) for r in rows)


def conversion_by_country_month(wh: Warehouse) -> DataFrame:
    """All-time country conversion repeated for each (year, month) of the date dimension."""
    months = observed_months(wh)
    g = country_conversion(wh).filter(F.col("visitors") > 0)
    if not months:
        return g.select(
            F.lit(None).cast("int").alias("year"), F.lit(None).cast("int").alias("month"), "country",
            "visitors", "buyers", pct(F.col("buyers"), F.col("visitors")).alias("conversion_pct"),
        ).limit(0)
    month_list = F.array(*[F.struct(F.lit(y).cast("int").alias("year"), F.lit(m).cast("int").alias("month")) for y, m in months])
    exploded = g.select("*", F.explode(month_list).alias("ym"))
    return exploded.select(
        F.col("ym.year").alias("year"),
        F.col("ym.month").alias("month"),
        "country",
        "visitors",
        "buyers",
        pct(F.col("buyers"), F.col("visitors")).alias("conversion_pct"),
    )


def conversion_by_country_month_activity(wh: Warehouse) -> DataFrame:
    """Country conversion per calendar month, counting visitors and buyers active in that month."""
    months = wh.dim_date.select("date_id", "year", "month")
    users = wh.dim_user.filter(F.col("country").isNotNull()).select("user_id", "country")
    active = (
        wh.fact_events.filter(F.col("user_id").isNotNull()).select("date_id", "user_id")
        .join(months, "date_id").select("year", "month", "user_id").distinct()
    )
    bought = (
        wh.fact_sales.filter(F.col("user_id").isNotNull()).select("date_id", "user_id")
        .join(months, "date_id").select("year", "month", "user_id").distinct()
        .withColumn("_buyer", F.lit(1))
    )
    g = (
        active.join(users, "user_id")
        .join(bought, ["year", "month", "user_id"], "left")
        .groupBy("year", "month", "country")
        .agg(F.count(F.lit(1)).alias("visitors"), F.count("_buyer").alias("buyers"))
    )
    return g.select(
        "year", "month", "country", "visitors", "buyers",
        pct(F.col("buyers"), F.col("visitors")).alias("conversion_pct"),
    ).orderBy("year", "month", "country")


def conversion_at_most(snapshot: DataFrame, max_pct: float = 30) -> DataFrame:
    """Country-month snapshot rows with conversion at most ``max_pct``, by year and month."""
    return snapshot.filter(F.col("conversion_pct") <= F.lit(max_pct)).orderBy("year", "month", "country")


# ---------------------------------------------------------------- checkout abandonment


def _abandonment(checkouts: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Distinct checkout, linked and unlinked users per group, via per-user flags first."""
    per_user = checkouts.groupBy(*keys, "user_id").agg(
        F.max(F.col("sale_id").isNotNull().cast("int")).alias("_linked"),
        F.max(F.col("sale_id").isNull().cast("int")).alias("_unlinked"),
    )
    known = F.col("user_id").isNotNull()
    g = per_user.groupBy(*keys).agg(
        F.count("user_id").alias("checkout_users"),
        F.sum(F.when(known, F.col("_linked")).otherwise(0)).cast("long").alias("purchased_users"),
        F.sum(F.when(known, F.col("_unlinked")).otherwise(0)).cast("long").alias("abandoned_users"),
    )
    return g.withColumn("abandonment_pct", pct(F.col("abandoned_users"), F.col("checkout_users")))


def _checkouts(wh: Warehouse) -> DataFrame:
    return wh.fact_events.filter(F.col("event_type") == "begin_checkout").select("user_id", "sale_id", "date_id", "device_id")


def abandonment_total(wh: Warehouse) -> DataFrame:
    """Checkout abandonment over the whole period (one row)."""
    c = _checkouts(wh)
    per_user = c.groupBy("user_id").agg(
        F.max(F.col("sale_id").isNotNull().cast("int")).alias("_linked"),
        F.max(F.col("sale_id").isNull().cast("int")).alias("_unlinked"),
    ).filter(F.col("user_id").isNotNull())
    g = per_user.agg(
        F.count(F.lit(1)).alias("checkout_users"),
        F.coalesce(F.sum("_linked"), F.lit(0)).cast("long").alias("purchased_users"),
        F.coalesce(F.sum("_unlinked"), F.lit(0)).cast("long").alias("abandoned_users"),
    )
    return g.withColumn("abandonment_pct", pct(F.col("abandoned_users"), F.col("checkout_users")))


def _device_types(wh: Warehouse) -> DataFrame:
    return wh.dim_device.select("device_id", "device_type")


ABANDON_COLUMNS = ("checkout_users", "purchased_users", "abandoned_users", "abandonment_pct")


def abandonment_by_device(wh: Warehouse) -> DataFrame:
    """Checkout abandonment per device type (rows without a device drop), highest rate first."""
    c = _checkouts(wh).join(_device_types(wh), "device_id")
    return _abandonment(c, ("device_type",)).select("device_type", *ABANDON_COLUMNS).orderBy(
        F.col("abandonment_pct").desc_nulls_first(), F.col("device_type").asc_nulls_first()
    )


def abandonment_weekly(wh: Warehouse) -> DataFrame:
    """Checkout abandonment per report week."""
    c = _checkouts(wh).join(wh.week_calendar, "date_id")
    return _abandonment(c, ("year", "week")).select("year", "week", *ABANDON_COLUMNS).orderBy("year", "week")


def abandonment_weekly_by_device(wh: Warehouse) -> DataFrame:
    """Checkout abandonment per device type and report week."""
    c = _checkouts(wh).join(_device_types(wh), "device_id").join(wh.week_calendar, "date_id")
    return _abandonment(c, ("device_type", "year", "week")).select(
        "device_type", "year", "week", *ABANDON_COLUMNS
    ).orderBy(F.col("device_type").asc_nulls_last(), "year", "week")


def abandonment_week_over_week(weekly: DataFrame) -> DataFrame:
    """Each weekly abandonment measure minus the previous week row's (first row NULL)."""
    w = Window.orderBy("year", "week")
    return weekly.select(
        "year",
        "week",
        (F.col("checkout_users") - F.lag("checkout_users").over(w)).cast("long").alias("delta_checkout"),
        (F.col("purchased_users") - F.lag("purchased_users").over(w)).cast("long").alias("delta_purchased"),
        (F.col("abandoned_users") - F.lag("abandoned_users").over(w)).cast("long").alias("delta_abandoned"),
        (F.col("abandonment_pct") - F.lag("abandonment_pct").over(w)).cast("decimal(38,2)").alias("delta_abandonment_pct"),
    ).orderBy("year", "week")


# ---------------------------------------------------------------- revenue by device


def revenue_by_device_from(lines: DataFrame, devices: DataFrame) -> DataFrame:
    """Buying users, revenue and revenue share per device type over sales lines with a device."""
    per_device = lines.filter(F.col("device_id").isNotNull()).groupBy("device_id").agg(
        F.sum("amount").alias("revenue")
    )
    users = lines.filter(F.col("device_id").isNotNull() & F.col("user_id").isNotNull()).select("device_id", "user_id")
    types = devices.select("device_id", "device_type")
    rev = per_device.join(types, "device_id").groupBy("device_type").agg(F.sum("revenue").cast(MONEY_SUM).alias("revenue"))
    cnt = users.join(types, "device_id").groupBy(F.col("device_type").alias("_type")).agg(
        F.count_distinct("user_id").alias("users")
    )
    g = rev.join(cnt, rev["device_type"].eqNullSafe(cnt["_type"]), "left").select(
        "device_type", F.coalesce("users", F.lit(0)).cast("long").alias("users"), "revenue"
    )
    total = F.sum("revenue").over(Window.partitionBy())
    g = g.withColumn("revenue_pct", pct(F.col("revenue"), total, scale=6))
    return g.select("device_type", "users", "revenue", "revenue_pct").orderBy(
        F.col("revenue").desc_nulls_first(), F.col("device_type").asc_nulls_first()
    )


def revenue_by_device(wh: Warehouse) -> DataFrame:
    """Revenue and buying users per device type with each type's share of device-matched revenue."""
    return revenue_by_device_from(wh.fact_sales, wh.dim_device)


# ---------------------------------------------------------------- funnel

FUNNEL_STEPS = (("view_item", "viewers"), ("add_to_cart", "carters"), ("begin_checkout", "checkouts"), ("purchase", "buyers"))


def checkout_funnel(wh: Warehouse) -> DataFrame:
    """Weekly distinct users reaching each shopping step, and the share passing each step.

    Counts staged events with a browser id and a valid date, by report week: users with
    a view_item, an add_to_cart, a begin_checkout and a purchase event that week.
    cart_pct = carters / viewers, checkout_pct = checkouts / carters and
    purchase_pct = buyers / checkouts, as percentages to two places (NULL over zero).
    Steps are counted independently, so a user may purchase without a logged view.
    """
    weeks = wh.week_calendar
    rows = (
        wh.stg_events.filter(F.col("user_pseudo_id").isNotNull() & F.col("event_name").isin(*[e for e, _ in FUNNEL_STEPS]))
        .select(date_id(F.col("event_date")).alias("date_id"), "user_pseudo_id", "event_name")
        .join(weeks, "date_id")
    )
    per_user = rows.groupBy("year", "week", "user_pseudo_id").agg(
        *[F.max((F.col("event_name") == e).cast("int")).alias(n) for e, n in FUNNEL_STEPS]
    )
    g = per_user.groupBy("year", "week").agg(*[F.sum(n).cast("long").alias(n) for _, n in FUNNEL_STEPS])
    return g.select(
        "year", "week", "viewers", "carters", "checkouts", "buyers",
        pct(F.col("carters"), F.col("viewers")).alias("cart_pct"),
        pct(F.col("checkouts"), F.col("carters")).alias("checkout_pct"),
        pct(F.col("buyers"), F.col("checkouts")).alias("purchase_pct"),
    ).orderBy("year", "week")


# ---------------------------------------------------------------- sessions


def session_engagement(flat: DataFrame) -> DataFrame:
    """Weekly sessions, the share that engaged, and mean engagement time per session.

    A session is a (browser id, ga_session_id) pair of the flat events with both set; it
    belongs to the report week of its earliest event with a valid date (the earlier
    date when two events share that instant). A session is
    engaged when any of its events has session_engaged = '1'; its engagement time is the
    sum of engagement_time_msec over its events (blank or missing counts 0).
    engagement_pct = engaged / sessions and avg_engagement_msec = total time / sessions,
    both to two places, half away from zero.
    """
    eng = F.coalesce(F.nullif(F.col("engagement_time_msec").cast("string"), F.lit("")).try_cast("bigint"), F.lit(0).cast("bigint"))
    rows = flat.filter(
        F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull() & event_day(F.col("event_date")).isNotNull()
    ).select(
        "user_pseudo_id",
        F.col("ga_session_id").cast("string").alias("session"),
        F.col("event_timestamp").cast("long").alias("ts"),
        event_day(F.col("event_date")).alias("day"),
        (F.col("session_engaged").cast("string") == F.lit("1")).alias("engaged"),
        eng.alias("eng"),
    )
    sessions = rows.groupBy("user_pseudo_id", "session").agg(
        F.min(F.struct("ts", "day"))["day"].alias("day"),
        F.max(F.coalesce(F.col("engaged"), F.lit(False))).alias("engaged"),
        F.sum("eng").alias("eng"),
    )
    g = sessions.groupBy(report_year(F.col("day")).alias("year"), report_week(F.col("day")).alias("week")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("engaged"), F.lit(1))).alias("engaged_sessions"),
        F.sum("eng").alias("_eng"),
    )
    return g.select(
        "year", "week", "sessions", "engaged_sessions",
        pct(F.col("engaged_sessions"), F.col("sessions")).alias("engagement_pct"),
        round_ratio(F.col("_eng"), F.col("sessions"), digits=2).alias("avg_engagement_msec"),
    ).orderBy("year", "week")
