"""Order lines: deduplication, product mean prices, quantiles and price outliers.

All statistics are taken over the distinct lines.  Outliers are judged against
the Tukey fences of the whole table; they are reported, never removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.numeric import cents_mean_rounded, to_cents
from souk.functions.text import translate
from souk.operators.profile import describe_numeric
from souk.operators.rows import dedup_rows
from souk.operators.stats import (
    fence_bounds,
    inside_fences,
    outside_fences,
    quantile_values,
    tukey_fences,
    with_group_aggregate,
)
from souk.sources.tables import read_table

LINE_COLUMNS = (
    "order_id",
    "order_item_id",
    "product_id",
    "seller_id",
    "shipping_limit_date",
    "price",
    "freight_value",
)
NUMERIC_LINE_COLUMNS = ("order_item_id", "price", "freight_value")

# Quantiles the price report shows: quartiles plus the 95th percentile of price,
# quartiles of freight.
PRICE_QUANTILES = (0.25, 0.5, 0.75, 0.95)
FREIGHT_QUANTILES = (0.25, 0.75)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Order lines with identical rows collapsed to one."""
    return dedup_rows(lines)


def with_product_average_price(lines: DataFrame, name: str = "average_prices") -> DataFrame:
    """Add each product's mean price, exact in cents, rounded half to even.

    Prices are summed as whole cents per product (a grouped aggregate with a
    map-side combine, then joined back), so a product holding a tenth of all
    lines is one row of the joined table, not one oversized task.
    """
    out = with_group_aggregate(
        lines,
        ["product_id"],
        {"_sum_cents": F.sum(to_cents("price")), "_n_prices": F.count("price")},
    )
    return out.withColumn(name, cents_mean_rounded("_sum_cents", "_n_prices")).drop("_sum_cents", "_n_prices")


def clean_order_items(lines: DataFrame) -> DataFrame:
    """Distinct order lines with their product's mean price; outliers stay."""
    cleaned = with_product_average_price(distinct_lines(lines.select(*LINE_COLUMNS)))
    return cleaned.select(*LINE_COLUMNS, "average_prices")


def price_quantiles(lines: DataFrame, exact: bool = True) -> DataFrame:
    """``(column_name, p, value)`` for price and freight quantiles of distinct lines."""
    return quantile_values(
        distinct_lines(lines),
        [("price", PRICE_QUANTILES), ("freight_value", FREIGHT_QUANTILES)],
        exact=exact,
    )


def approx_price_quantiles(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``(p, value)``: price quantiles by rank, without interpolation, bounded memory."""
    q = quantile_values(distinct_lines(lines), [("price", PRICE_QUANTILES)], exact=False, accuracy=accuracy)
    return q.select("p", "value")


def line_fences(lines: DataFrame) -> DataFrame:
    """Tukey fences of price and freight over distinct lines."""
    return tukey_fences(distinct_lines(lines), ["price", "freight_value"])


def price_outliers(lines: DataFrame) -> DataFrame:
    """Distinct lines priced strictly outside the price fences."""
    return outside_fences(distinct_lines(lines), "price")


def price_inliers(lines: DataFrame) -> DataFrame:
    """Distinct lines priced within the price fences, ends included."""
    return inside_fences(distinct_lines(lines), "price")


def freight_inliers(lines: DataFrame) -> DataFrame:
    """Distinct lines whose freight lies within the freight fences."""
    return inside_fences(distinct_lines(lines), "freight_value")


def product_outliers(lines: DataFrame, product_id) -> DataFrame:
    """Price outliers of one product, judged by the fences of all lines.

    ``product_id`` is a value or a Column (for example a scalar subquery).
    """
    pid = product_id if isinstance(product_id, F.Column) else F.lit(product_id)
    return price_outliers(lines).filter(F.col("product_id") == pid)


def busiest_product(lines: DataFrame) -> F.Column:
    """Scalar subquery: the product with most distinct lines, ties to the smallest id."""
    counts = distinct_lines(lines).groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.desc("n"), F.asc("product_id")).limit(1).select("product_id").scalar()


def product_outlier_counts(lines: DataFrame) -> DataFrame:
    """Per product: distinct lines, price outliers under global fences, NULL prices."""
    distinct = distinct_lines(lines)
    lower, upper = fence_bounds(distinct, "price")
    price = F.col("price")
    return distinct.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if((price < lower) | (price > upper)).alias("n_outliers"),
        F.count_if(price.isNull()).alias("n_null_price"),
    )


def seller_price_outliers(lines: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller: distinct lines, price outliers under the global fences and their share.

    Fences are those of all distinct lines, so a seller is judged against the
    whole market.  Lines are counted per seller in one grouped aggregate (a
    seller holding a third of the lines is pre-summed in every task); only the
    per-seller result meets the sellers table, for the seller's state (the
    smallest one when a seller's rows disagree).  Sellers missing from the
    sellers table keep a NULL state.
    """
    distinct = distinct_lines(lines)
    lower, upper = fence_bounds(distinct, "price")
    price = F.col("price")
    per_seller = distinct.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(price < lower).alias("n_below"),
        F.count_if(price > upper).alias("n_above"),
    )
    states = (
        sellers.filter(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(F.min("seller_state").alias("seller_state"))
    )
    n_outliers = F.col("n_below") + F.col("n_above")
    return per_seller.join(states, "seller_id", "left").select(
        "seller_id",
        "seller_state",
        "n_lines",
        n_outliers.alias("n_outliers"),
        "n_above",
        "n_below",
        (n_outliers / F.col("n_lines")).alias("outlier_share"),
    )


def describe_lines(lines: DataFrame) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of the numeric line columns."""
    return describe_numeric(distinct_lines(lines), NUMERIC_LINE_COLUMNS)


def category_price_summary(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, mean and median price per English category of the line's product.

    A product's category is the smallest non-NULL translated category among its
    rows; lines of unknown products fall in the NULL category.
    """
    categories = (
        products.select("product_id", translate("product_category_name").alias("category"))
        .filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.min("category").alias("category"))
    )
    # Lines are first reduced to one row per (product, price) with its count,
    # so the join on product_id never meets a hot product's lines one by one.
    per_price = distinct_lines(lines).groupBy("product_id", "price").agg(F.count(F.lit(1)).alias("_n"))
    with_category = per_price.join(categories, "product_id", "left")
    # The median's task then gets each price of a category once.
    with_category = with_category.groupBy("category", "price").agg(F.sum("_n").alias("_n"))
    priced = F.col("price").isNotNull()
    return with_category.groupBy("category").agg(
        F.sum("_n").cast("bigint").alias("n_lines"),
        (F.sum(F.when(priced, F.col("price") * F.col("_n"))) / F.sum(F.when(priced, F.col("_n")))).alias("mean_price"),
        F.percentile("price", F.lit(0.5), F.col("_n")).alias("median_price"),
    )


def category_freight_rates(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Freight per kilogram and per litre of product volume, per English category.

    A product's category, weight and volume (length x height x width) are the
    smallest non-NULL values among its rows.  Rates divide the freight of lines
    with a freight value by the weight or volume they shipped; only products of
    positive weight (volume) count towards the rate per kilogram (litre).  Lines
    are reduced to one row per product before meeting the products, so a hot
    product is one row of the join.
    """
    per_product = distinct_lines(lines).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count("freight_value").alias("_n_freight"),
        F.sum("freight_value").alias("_freight"),
    )
    volume = F.col("product_length_cm") * F.col("product_height_cm") * F.col("product_width_cm")
    sizes = (
        products.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.min(translate("product_category_name")).alias("category"),
            F.min("product_weight_g").alias("_weight_g"),
            F.min(volume).alias("_volume_cm3"),
        )
    )
    joined = per_product.join(sizes, "product_id", "left")
    weighed = F.col("_weight_g") > 0
    measured = F.col("_volume_cm3") > 0
    grams = F.sum(F.when(weighed, F.col("_n_freight") * F.col("_weight_g")))
    cm3 = F.sum(F.when(measured, F.col("_n_freight") * F.col("_volume_cm3")))
    return joined.groupBy("category").agg(
        F.sum("_n").cast("bigint").alias("n_lines"),
        (F.sum("_freight") / F.sum("_n_freight")).alias("mean_freight"),
        (F.sum(F.when(weighed, F.col("_freight"))) / (grams / F.lit(1000.0))).alias("freight_per_kg"),
        (F.sum(F.when(measured, F.col("_freight"))) / (cm3 / F.lit(1000.0))).alias("freight_per_litre"),
    )


# ---------------------------------------------------------------------------
# Jobs over tables stored under a root folder.


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_lines")


def clean_order_items_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_order_items(_lines(spark, root))


def exact_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return price_quantiles(_lines(spark, root))


def approx_price_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_price_quantiles(_lines(spark, root))


def iqr_fences_job(spark: SparkSession, root: str) -> DataFrame:
    return line_fences(_lines(spark, root))


def iqr_outliers_job(spark: SparkSession, root: str) -> DataFrame:
    return price_outliers(_lines(spark, root))


def iqr_inliers_job(spark: SparkSession, root: str) -> DataFrame:
    return price_inliers(_lines(spark, root))


def freight_inliers_job(spark: SparkSession, root: str) -> DataFrame:
    return freight_inliers(_lines(spark, root))


def product_outliers_job(spark: SparkSession, root: str) -> DataFrame:
    lines = _lines(spark, root)
    return product_outliers(lines, busiest_product(lines))


def product_outlier_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return product_outlier_counts(_lines(spark, root))


def seller_price_outliers_job(spark: SparkSession, root: str) -> DataFrame:
    return seller_price_outliers(_lines(spark, root), read_table(spark, root, "merchants"))


def product_size_freight_job(spark: SparkSession, root: str) -> DataFrame:
    return category_freight_rates(_lines(spark, root), read_table(spark, root, "products"))


def describe_numeric_job(spark: SparkSession, root: str) -> DataFrame:
    return describe_lines(_lines(spark, root))


def category_price_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return category_price_summary(_lines(spark, root), read_table(spark, root, "products"))


def head_rows_job(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    from souk.operators.rows import head_rows

    lines = read_table(spark, root, "order_lines", position=True)
    return head_rows(lines, n).select("position", *LINE_COLUMNS)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables as views) stating what the queries
# above return; the tests compare both.

_DISTINCT_LINES = "WITH d AS (SELECT DISTINCT * FROM order_lines)"

_FENCES = """
f AS (SELECT quantile_cont(price, 0.25) - 1.5 * (quantile_cont(price, 0.75) - quantile_cont(price, 0.25)) AS lo,
             quantile_cont(price, 0.75) + 1.5 * (quantile_cont(price, 0.75) - quantile_cont(price, 0.25)) AS hi
      FROM d)"""

CLEAN_ORDER_ITEMS_SQL = f"""
{_DISTINCT_LINES},
m AS (SELECT product_id, sum(CAST(round(price * 100) AS BIGINT)) AS s, count(price) AS n
      FROM d WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT d.*,
       CASE WHEN m.n > 0 THEN CAST(m.s // m.n
            + CASE WHEN 2 * (m.s % m.n) > m.n OR (2 * (m.s % m.n) = m.n AND (m.s // m.n) % 2 = 1) THEN 1 ELSE 0 END
            AS DOUBLE) / 100 END AS average_prices
FROM d LEFT JOIN m ON d.product_id = m.product_id
"""

EXACT_QUANTILES_SQL = f"""
{_DISTINCT_LINES}
SELECT 'price' AS column_name, CAST(0.25 AS DOUBLE) AS p, quantile_cont(price, 0.25) AS value FROM d
UNION ALL SELECT 'price', 0.5, quantile_cont(price, 0.5) FROM d
UNION ALL SELECT 'price', 0.75, quantile_cont(price, 0.75) FROM d
UNION ALL SELECT 'price', 0.95, quantile_cont(price, 0.95) FROM d
UNION ALL SELECT 'freight_value', 0.25, quantile_cont(freight_value, 0.25) FROM d
UNION ALL SELECT 'freight_value', 0.75, quantile_cont(freight_value, 0.75) FROM d
"""

IQR_FENCES_SQL = f"""
{_DISTINCT_LINES},
q AS (SELECT 'price' AS column_name, quantile_cont(price, 0.25) AS q25, quantile_cont(price, 0.75) AS q75 FROM d
      UNION ALL
      SELECT 'freight_value', quantile_cont(freight_value, 0.25), quantile_cont(freight_value, 0.75) FROM d)
SELECT column_name, q25, q75, q75 - q25 AS iqr, q25 - 1.5 * (q75 - q25) AS lower, q75 + 1.5 * (q75 - q25) AS upper
FROM q
"""

IQR_OUTLIERS_SQL = f"""
{_DISTINCT_LINES},{_FENCES}
SELECT d.* FROM d, f WHERE d.price < f.lo OR d.price > f.hi
"""

IQR_INLIERS_SQL = f"""
{_DISTINCT_LINES},{_FENCES}
SELECT d.* FROM d, f WHERE d.price >= f.lo AND d.price <= f.hi
"""

FREIGHT_INLIERS_SQL = f"""
{_DISTINCT_LINES},
f AS (SELECT quantile_cont(freight_value, 0.25) AS q25, quantile_cont(freight_value, 0.75) AS q75 FROM d)
SELECT d.* FROM d, f
WHERE d.freight_value >= f.q25 - 1.5 * (f.q75 - f.q25) AND d.freight_value <= f.q75 + 1.5 * (f.q75 - f.q25)
"""

PRODUCT_OUTLIERS_SQL = f"""
{_DISTINCT_LINES},{_FENCES},
top AS (SELECT product_id FROM d GROUP BY product_id ORDER BY count(*) DESC, product_id ASC LIMIT 1)
SELECT d.* FROM d, f, top
WHERE (d.price < f.lo OR d.price > f.hi) AND d.product_id = top.product_id
"""

PRODUCT_OUTLIER_COUNTS_SQL = f"""
{_DISTINCT_LINES},{_FENCES}
SELECT product_id, count(*) AS n_rows,
       count(*) FILTER (WHERE d.price < f.lo OR d.price > f.hi) AS n_outliers,
       count(*) FILTER (WHERE d.price IS NULL) AS n_null_price
FROM d, f GROUP BY product_id
"""

SELLER_PRICE_OUTLIERS_SQL = f"""
{_DISTINCT_LINES},{_FENCES},
s AS (SELECT seller_id, min(seller_state) AS seller_state FROM merchants
      WHERE seller_id IS NOT NULL GROUP BY seller_id),
c AS (SELECT seller_id, count(*) AS n_lines,
             count(*) FILTER (WHERE d.price < f.lo) AS n_below,
             count(*) FILTER (WHERE d.price > f.hi) AS n_above
      FROM d, f GROUP BY seller_id)
SELECT c.seller_id, s.seller_state, c.n_lines, c.n_below + c.n_above AS n_outliers, c.n_above, c.n_below,
       (c.n_below + c.n_above) / c.n_lines AS outlier_share
FROM c LEFT JOIN s ON c.seller_id = s.seller_id
"""

DESCRIBE_NUMERIC_SQL = f"{_DISTINCT_LINES}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean,
       CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS stddev, CAST(min({c}) AS DOUBLE) AS min,
       quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75,
       CAST(max({c}) AS DOUBLE) AS max FROM d"""
    for c in NUMERIC_LINE_COLUMNS
)


def _mapping_values_sql() -> str:
    from souk.functions.text import CATEGORY_TRANSLATION

    return ", ".join(f"('{k}', '{v}')" for k, v in CATEGORY_TRANSLATION)


CATEGORY_PRICE_SUMMARY_SQL = f"""
{_DISTINCT_LINES},
mapping(pt, en) AS (VALUES {_mapping_values_sql()}),
cat AS (SELECT p.product_id, min(coalesce(mapping.en, p.product_category_name)) AS category
        FROM products p LEFT JOIN mapping ON p.product_category_name = mapping.pt
        WHERE p.product_id IS NOT NULL GROUP BY p.product_id)
SELECT cat.category, count(*) AS n_lines, avg(d.price) AS mean_price, quantile_cont(d.price, 0.5) AS median_price
FROM d LEFT JOIN cat ON d.product_id = cat.product_id
GROUP BY cat.category
"""

PRODUCT_SIZE_FREIGHT_SQL = f"""
{_DISTINCT_LINES},
mapping(pt, en) AS (VALUES {_mapping_values_sql()}),
pp AS (SELECT product_id, count(*) AS n, count(freight_value) AS nf, sum(freight_value) AS fr
       FROM d GROUP BY product_id),
sz AS (SELECT p.product_id, min(coalesce(mapping.en, p.product_category_name)) AS category,
              min(p.product_weight_g) AS w,
              min(p.product_length_cm * p.product_height_cm * p.product_width_cm) AS v
       FROM products p LEFT JOIN mapping ON p.product_category_name = mapping.pt
       WHERE p.product_id IS NOT NULL GROUP BY p.product_id)
SELECT sz.category, CAST(sum(pp.n) AS BIGINT) AS n_lines, sum(pp.fr) / sum(pp.nf) AS mean_freight,
       sum(CASE WHEN sz.w > 0 THEN pp.fr END) / (sum(CASE WHEN sz.w > 0 THEN pp.nf * sz.w END) / 1000.0)
           AS freight_per_kg,
       sum(CASE WHEN sz.v > 0 THEN pp.fr END) / (sum(CASE WHEN sz.v > 0 THEN pp.nf * sz.v END) / 1000.0)
           AS freight_per_litre
FROM pp LEFT JOIN sz ON pp.product_id = sz.product_id
GROUP BY sz.category
"""
