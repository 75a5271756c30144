"""Dashboard and data-quality reports over sales, masters and dimensions.

Each report aggregates the sales lines as early as possible (map-side partial
aggregation) and joins dimensions to the aggregate rather than to every line,
so the large side never meets a wide join. Distinct counts run as Spark's
two-level distinct aggregation, which spreads a hot key's distinct values
over tasks instead of collecting them into one.
"""

from __future__ import annotations

import datetime as dt
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from posflow.functions.timecols import date_text, jst_date_of, text_date, to_date_value
from posflow.operators.joins import broadcast_if_small, join_dimension
from posflow.operators.sales import (
    jst_hour,
    jst_month_of,
    product_wide,
    trailing_days,
)

GUEST_MEMBER = "0000000000"
RECEIPT_KEY = ["office", "purchase_date", "posnumber", "sheetnumber"]


def daily_sales_by_office(staging: DataFrame, as_of: dt.date | str, days_back: int = 10) -> DataFrame:
    """Per JST day and store in the summary window: amount, lines, receipts."""
    w = trailing_days(staging, as_of, days_back)
    return (
        w.groupBy(text_date("purchase_date").alias("purchase_date"), "office")
        .agg(
            F.sum("amount").alias("amount"),
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("posnumber", "sheetnumber").alias("receipts"),
        )
    )


def top_products_by_office(
    staging: DataFrame, as_of: dt.date | str, days_back: int = 10, top: int = 10
) -> DataFrame:
    """The ``top`` products of each store by amount over the window.

    Ties by ``jan_code`` ascending; ranks are consecutive. The per-(store,
    product) aggregate is bounded by the product count, and the rank filter
    runs as a partial window group limit before the shuffle.
    """
    per_product = (
        trailing_days(staging, as_of, days_back).groupBy("office", "jan_code").agg(F.sum("amount").alias("amount"))
    )
    w = Window.partitionBy("office").orderBy(F.desc("amount"), F.asc("jan_code"))
    return (
        per_product.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("office", F.col("rank").cast("int").alias("rank"), "jan_code", "amount")
    )


def receipt_totals(staging: DataFrame) -> DataFrame:
    """Per receipt: its member when all lines share one, lines, quantity, amount."""
    return staging.groupBy(*RECEIPT_KEY).agg(
        F.when(F.min("member") == F.max("member"), F.min("member")).alias("member"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("quantity"),
        F.sum("amount").alias("amount"),
    )


LARGE_RECEIPT = 500


def products_bought_together(staging: DataFrame, large: int = LARGE_RECEIPT) -> DataFrame:
    """Receipts with both of two products, and those with each, for every pair bought together at least once.

    Lines with a quantity above 0 count, each product once a receipt. ``product_a`` is the
    smaller code. A receipt with more than ``large`` products, such as a wholesale order, is
    dealt out over tasks: each part of its products meets all of them.
    """
    lines = staging.where("quantity > 0").select(*RECEIPT_KEY, F.col("jan_code").alias("product"))
    receipts = lines.groupBy(*RECEIPT_KEY).agg(F.sort_array(F.collect_set("product")).alias("products")).select("products")
    size = F.size("products")
    whole = receipts.where(size.between(2, large)).select("products", F.lit(1).alias("start"), size.alias("length"))
    start = F.explode(F.sequence(F.lit(1), size, F.lit(large))).alias("start")
    parts = receipts.where(size > large).select("products", start).withColumn("length", F.lit(large))
    parts = whole.unionByName(parts.repartition("products", "start"))
    left = parts.select("products", F.col("start"), F.posexplode(F.slice("products", F.col("start"), F.col("length"))).alias("at", "product_a"))
    later = F.slice("products", F.col("start") + F.col("at") + 1, size)
    pairs = left.select("product_a", F.explode(later).alias("product_b"))
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("receipts"))
    each = receipts.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("n"))
    for side in ("a", "b"):
        pairs = pairs.join(each.select(F.col("product").alias(f"product_{side}"), F.col("n").alias(f"receipts_{side}")), f"product_{side}")
    return pairs.select("product_a", "product_b", "receipts", "receipts_a", "receipts_b")


def summary_as_published(staging: DataFrame, days_back: int = 10) -> DataFrame:
    """The daily summary as each night published it, from the first to the latest delivery.

    A night knows the lines delivered up to its date ``as_of``. Lines are first added up by
    delivery and business day. Each of these sums then counts for the nights from its
    delivery on, as long as its day is in their window.
    """
    sums = staging.groupBy("delivery_date", "purchase_date").agg(
        F.sum("amount").alias("amount"), F.count("*").alias("lines")
    )
    delivered, day = text_date("delivery_date"), text_date("purchase_date")
    last = sums.agg(F.max(delivered).alias("last_night"))  # one row
    known = sums.select(delivered.alias("delivered"), day.alias("purchase_date"), "amount", "lines").join(F.broadcast(last))
    first, until = F.greatest("delivered", "purchase_date"), F.least(F.date_add("purchase_date", days_back), "last_night")
    nights = known.where(first <= until).withColumn("as_of", F.explode(F.sequence(first, until)))
    return nights.groupBy("as_of", "purchase_date").agg(
        F.sum("amount").cast("decimal(38,9)").alias("amount_daily"), F.sum("lines").alias("count_number")
    )


def member_activity(staging: DataFrame, guest: str = GUEST_MEMBER) -> DataFrame:
    """Per identified member: first and last JST day, receipts, lines and spend."""
    return (
        staging.where(F.col("member") != F.lit(guest))
        .groupBy("member")
        .agg(
            F.min("purchase_date").alias("first_text"),
            F.max("purchase_date").alias("last_text"),
            F.count_distinct(*RECEIPT_KEY).alias("receipts"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("amount").alias("amount"),
        )
        .select(
            "member",
            text_date("first_text").alias("first_date"),
            text_date("last_text").alias("last_date"),
            "receipts",
            "lines",
            "amount",
        )
    )


def member_cohort_retention(sales: DataFrame, guest: str = GUEST_MEMBER) -> DataFrame:
    """How many members of each first-purchase month come back in later months, and what they spend.

    sales: lines whose reissued members are already replaced, so that a new card starts no
    new cohort. Lines are added up by member and month before the first month is looked up.
    """
    month = F.trunc(text_date("purchase_date"), "month")
    months = sales.where(F.col("member") != guest).groupBy("member", month.alias("month")).agg(F.sum("amount").alias("amount"))
    first = F.min("month").over(Window.partitionBy("member"))
    kept = (
        months.withColumn("cohort_month", first)
        .groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"))
        .agg(F.count("*").alias("members"), F.sum("amount").cast("decimal(38,9)").alias("amount"))
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("members"))).over(Window.partitionBy("cohort_month"))
    return kept.select("cohort_month", "months_since", size.alias("cohort_size"), "members", "amount")


def delivery_partition_stats(staging: DataFrame) -> DataFrame:
    """Per delivery partition: lines, amount, business-day range, late lines."""
    late = F.datediff(text_date("delivery_date"), text_date("purchase_date")) > 1
    return staging.groupBy("delivery_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("amount").alias("amount"),
        F.min("purchase_date").alias("min_purchase_date"),
        F.max("purchase_date").alias("max_purchase_date"),
        F.count_if(late).alias("late_lines"),
    )


def late_delivery_report(staging: DataFrame) -> DataFrame:
    """Lines and amount by delivery lag in days (can be zero or negative)."""
    lag = F.datediff(text_date("delivery_date"), text_date("purchase_date")).cast("int")
    return staging.groupBy(lag.alias("lag_days")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("amount")
    )


def delivery_gap_report(
    files: DataFrame,
    offices: DataFrame,
    new_codes: DataFrame,
    staging: DataFrame,
    hand_lines: DataFrame,
    as_of: dt.date | str,
    days_back: int = 10,
) -> DataFrame:
    """Stores' finished business days of the summary window without a sales file or without sales.

    ``missing_feed``: no file came for the day, though its sales may have arrived another way.
    ``quiet_day``: a file came, but nothing was sold. Files count however late they are.
    """
    last = to_date_value(as_of)
    days = [date_text(last - dt.timedelta(days=n)) for n in range(days_back, 0, -1)]
    stores = offices.select(F.col("office_code").alias("office")).union(new_codes.where("kind = 'office'").select("code"))
    grid = stores.where("office is not null").distinct().withColumn("day", F.explode(F.array(*map(F.lit, days))))

    def in_window(rows: DataFrame, day: str) -> DataFrame:
        return rows.where(F.col(day).between(days[0], days[-1])).select("office", F.col(day).alias("day"))

    came = in_window(files, "business_date").distinct().withColumn("came", F.lit(True))
    sold = in_window(staging, "purchase_date").union(in_window(hand_lines, "purchase_date"))
    sold = sold.groupBy("office", "day").agg(F.count("*").alias("lines"))
    found = grid.join(came, ["office", "day"], "left").join(sold, ["office", "day"], "left")
    return found.where("came is null or lines is null").select(
        "office",
        text_date("day").alias("business_date"),
        F.when(F.col("came"), "quiet_day").otherwise("missing_feed").alias("status"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
    )


def duplicate_sales_lines(staging: DataFrame) -> DataFrame:
    """Groups of lines equal in all columns but the delivery, with more than one row.

    Equal lines are brought together first, so that lines are shuffled once for both counts.
    """
    cols = [c for c in staging.columns if c != "delivery_date"]
    return (
        staging.repartition(*cols)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("delivery_date").alias("deliveries"))
        .where(F.col("copies") > 1)
    )


def hourly_sales_profile(staging: DataFrame, offices: DataFrame) -> DataFrame:
    """Lines and amount by store type and JST hour; repeated store codes multiply."""
    per_office = staging.groupBy("office", jst_hour().alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amt")
    )
    o = offices.select(F.col("office_code"), "store_type")
    joined = join_dimension(per_office, o, [("office", "office_code")])
    return joined.groupBy("store_type", "hour").agg(F.sum("n").alias("lines"), F.sum("amt").alias("amount"))


def sales_by_region_zone(staging: DataFrame, offices: DataFrame) -> DataFrame:
    """Monthly sales per region and zone, with distinct store counts."""
    month = F.trunc(text_date("purchase_date"), "month")
    per_office = staging.groupBy(month.alias("month"), "office").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amt")
    )
    o = offices.select("office_code", "region_code", "zone_code")
    joined = join_dimension(per_office, o, [("office", "office_code")])
    return joined.groupBy("month", "region_code", "zone_code").agg(
        F.sum("amt").alias("amount"), F.sum("n").alias("lines"), F.count_distinct("office").alias("stores")
    )


def member_sales_by_age_band(staging: DataFrame, members: DataFrame) -> DataFrame:
    """Sales by sex and birth decade for members in the master."""
    per_member = staging.groupBy("member").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amt"))
    m = members.select("member_code", "sex", (F.col("birthyear") - F.pmod("birthyear", F.lit(10))).alias("birth_decade"))
    joined = join_dimension(per_member, m, [("member", "member_code")], how="inner")
    return joined.groupBy("sex", "birth_decade").agg(
        F.sum("amt").alias("amount"), F.sum("n").alias("lines"), F.count_distinct("member").alias("members")
    )


def _near_their_like(lines: DataFrame, code: str) -> DataFrame:
    """Lines dealt out by code before they are counted, so that no task holds most of the codes; hot codes are split."""
    return lines.hint("rebalance", code)


def unmatched_dimension_keys(
    staging: DataFrame, members: DataFrame, products: DataFrame, offices: DataFrame
) -> DataFrame:
    """Per dimension: sales codes with no master row, and the lines carrying them."""
    out = None
    for name, col, dim, key in (
        ("member", "member", members, "member_code"),
        ("product", "jan_code", products, "jan_code"),
        ("office", "office", offices, "office_code"),
    ):
        lines = staging.select(F.col(col).alias("code"))
        if name != "office":
            lines = _near_their_like(lines, "code")
        per_code = lines.groupBy("code").agg(F.count(F.lit(1)).alias("n"))
        keys = dim.select(F.col(key).alias("k")).distinct()
        missing = per_code.join(keys, per_code["code"] == keys["k"], "left_anti")
        row = missing.agg(F.count(F.lit(1)).alias("codes"), F.coalesce(F.sum("n"), F.lit(0)).alias("lines"))
        row = row.select(F.lit(name).alias("dimension"), "codes", F.col("lines").cast("bigint").alias("lines"))
        out = row if out is None else out.unionByName(row)
    return out


def approx_daily_unique_members(staging: DataFrame, guest: str = GUEST_MEMBER, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct identified members per JST day."""
    return (
        staging.where(F.col("member") != F.lit(guest))
        .groupBy(text_date("purchase_date").alias("purchase_date"))
        .agg(F.approx_count_distinct("member", rsd).cast("double").alias("members"))
    )


def approx_basket_value_quantiles(staging: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th-percentile receipt value per store."""
    receipts = staging.groupBy(*RECEIPT_KEY).agg(F.sum("amount").alias("value"))
    q = F.percentile_approx(F.col("value").cast("double"), [0.5, 0.9], accuracy)
    return receipts.groupBy("office").agg(q.alias("q")).select(
        "office", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def _wide_measures(
    fact: DataFrame,
    products: DataFrame,
    offices: DataFrame,
    items: DataFrame,
    makers: DataFrame,
    brands: DataFrame,
    soo: DataFrame,
    group: list[str],
    with_month: bool,
) -> DataFrame:
    """Sums over the wide sales table's rows without building it line by line.

    The fact is pre-aggregated per (product, store[, JST month]); joining the
    aggregate to the store dimension and to the product side repeats it once
    per matching dimension row, exactly as the wide table repeats lines. The
    member join cannot multiply rows: member codes are unique in the master.
    """
    keys = ["jan_code", "office"] + (["month"] if with_month else [])
    f = fact.withColumn("month", jst_month_of()) if with_month else fact
    agg = f.groupBy(*keys).agg(
        F.sum("amount").alias("amt"), F.sum("profit").alias("pft"), F.count(F.lit(1)).alias("n")
    )
    o = offices.select(F.col("office_code"))
    agg = join_dimension(agg, o, [("office", "office_code")])
    pw = product_wide(products, items, makers, brands, soo)
    agg = join_dimension(agg, pw, [("jan_code", "p_jan_code")])
    return agg.groupBy(*group).agg(
        F.sum("amt").alias("amount"), F.sum("pft").alias("profit"), F.sum("n").alias("lines")
    )


def monthly_sales_by_item_division(fact, products, offices, items, makers, brands, soo) -> DataFrame:
    return _wide_measures(
        fact, products, offices, items, makers, brands, soo, ["month", "item_code1", "item_code1_name"], True
    )


def monthly_sales_by_soo_division(fact, products, offices, items, makers, brands, soo) -> DataFrame:
    return _wide_measures(
        fact, products, offices, items, makers, brands, soo, ["month", "soo_code1", "soo_code1_name"], True
    )


def sales_by_maker_brand(fact, products, offices, items, makers, brands, soo) -> DataFrame:
    return _wide_measures(
        fact,
        products,
        offices,
        items,
        makers,
        brands,
        soo,
        ["maker_code", "maker_name", "brand_code", "brand_name"],
        False,
    )


def dangling_product_references(
    products: DataFrame, items: DataFrame, makers: DataFrame, brands: DataFrame, soo: DataFrame
) -> DataFrame:
    """Per reference kind: products with a NULL code, with a code matching no
    dimension row, and the distinct such codes."""
    out = None
    for name, col, dim, key in (
        ("item", "item_code", items, "item_code"),
        ("maker", "maker_code", makers, "maker_code"),
        ("brand", "brand_code", brands, "brand_code"),
        ("soo", "soo_item", soo, "soo_code"),
    ):
        keys = broadcast_if_small(dim.select(F.col(key).alias("k")).where(F.col("k").isNotNull()).distinct())
        p = products.select(F.col(col).alias("code"))
        flagged = p.join(keys, p["code"] == keys["k"], "left").select(
            "code", F.col("k").isNull().alias("unmatched")
        )
        row = flagged.agg(
            F.count_if(F.col("code").isNull()).alias("null_refs"),
            F.count_if(F.col("code").isNotNull() & F.col("unmatched")).alias("dangling"),
            F.count_distinct(F.when(F.col("code").isNotNull() & F.col("unmatched"), F.col("code"))).alias("codes"),
        )
        row = row.select(F.lit(name).alias("reference"), "null_refs", "dangling", "codes")
        out = row if out is None else out.unionByName(row)
    return out


def daily_totals_check(staging: DataFrame, fact: DataFrame) -> DataFrame:
    """Reconcile per JST day the staging's and the fact's line counts and amounts."""
    s = staging.groupBy(text_date("purchase_date").alias("jst_date")).agg(
        F.count(F.lit(1)).alias("staging_lines"), F.sum("amount").alias("staging_amount")
    )
    f = fact.groupBy(jst_date_of("purchase_timestamp").alias("jst_date")).agg(
        F.count(F.lit(1)).alias("fact_lines"), F.sum("amount").alias("fact_amount")
    )
    j = s.join(f, "jst_date", "full_outer")
    zero = F.lit(0).cast("decimal(38,9)")
    out = j.select(
        "jst_date",
        F.coalesce("staging_lines", F.lit(0)).cast("bigint").alias("staging_lines"),
        F.coalesce("staging_amount", zero).alias("staging_amount"),
        F.coalesce("fact_lines", F.lit(0)).cast("bigint").alias("fact_lines"),
        F.coalesce("fact_amount", zero).alias("fact_amount"),
    )
    return out.withColumn(
        "matches",
        (F.col("staging_lines") == F.col("fact_lines")) & (F.col("staging_amount") == F.col("fact_amount")),
    )


def trailing_blank_product_codes(staging: DataFrame, products: DataFrame) -> DataFrame:
    """Sales product codes missing from the master only because of trailing blanks.

    Per raw code that matches no master code exactly but does once trailing
    ASCII spaces are removed: the master code, lines and amount. Sales are
    aggregated per code before meeting the master.
    """
    per_code = staging.groupBy("jan_code").agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("amount"))
    codes = broadcast_if_small(products.select(F.col("jan_code").alias("k")).where(F.col("k").isNotNull()).distinct())
    unmatched = per_code.join(codes, per_code["jan_code"] == codes["k"], "left_anti")
    trimmed = unmatched.withColumn("master_code", F.regexp_replace("jan_code", " +$", ""))
    fixable = trimmed.join(codes, trimmed["master_code"] == codes["k"], "inner")
    return fixable.select("jan_code", "master_code", "lines", "amount")


CODE_COLUMNS = {
    "office": ["pos_lines.office", "hand_lines.office", "member_feed.belong", "member_master.belong"],
    "member": ["pos_lines.member", "hand_lines.member", "member_feed.member_code", "id_links.old_id", "id_links.new_id"],
}
BLANKS = " \t\u00a0\u3000"


def _plain(code: str) -> Column:
    """A code without blanks and with its ASCII letters in lower case."""
    return F.translate(code, string.ascii_uppercase + BLANKS, string.ascii_lowercase)


def _by_code(rows: DataFrame, code: str) -> DataFrame:
    """Rows dealt out by code to all shuffle partitions, which aren't merged even if they are small.

    Each task then holds few codes, whether it counts them or joins them with others dealt out alike.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), code)


def master_code_hygiene(tables: dict[str, DataFrame]) -> DataFrame:
    """Office and member codes that miss a master code only through blanks or letter case.

    tables: by name, those of ``CODE_COLUMNS``, ``offices`` and ``new_codes``. Each column is
    first brought down to its distinct codes; only these meet the masters. A code that fits
    several master codes has a row for each. ``amount`` is null for tables without amounts.
    """
    found = None
    for kind, own, key in (("office", "offices", "office_code"), ("member", "member_master", "member_code")):
        issued = tables["new_codes"].where(F.col("kind") == kind).select("code")
        masters = tables[own].select(F.col(key).alias("master_code")).union(issued).where("master_code is not null")
        deal = _by_code if kind == "member" else lambda rows, code: rows
        masters = deal(masters, "master_code").distinct()
        missed = None
        for source in CODE_COLUMNS[kind]:
            table, column = source.split(".")
            amount = F.sum("amount") if "amount" in tables[table].columns else F.lit(None)
            counted = deal(tables[table], column).groupBy(F.col(column).alias("code")).agg(
                F.count("*").alias("lines"), amount.cast("decimal(38,9)").alias("amount")
            )
            counted = counted.select(F.lit(source).alias("source"), "code", "lines", "amount")
            unknown = counted.join(masters, counted["code"] == masters["master_code"], "left_anti")
            missed = unknown if missed is None else missed.union(unknown)
        missed = missed.withColumn("plain", _plain("code"))
        matched = missed.where("plain <> ''").join(masters.withColumn("plain", _plain("master_code")), "plain")
        matched = matched.select("source", "code", "master_code", "lines", "amount")
        found = matched if found is None else found.union(matched)
    return found
