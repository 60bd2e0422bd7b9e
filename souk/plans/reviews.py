"""Reviews: fill missing comments, label them by keyword rules, drop repeats.

Labelling is one CASE expression over substring tests, evaluated in generated
code with no Python worker.  A review that repeats another apart from its
review_id is dropped; the first in file order keeps its id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.functions.temporal import mean_micros, micros_between, parse_timestamp
from souk.functions.text import NO_COMMENT, classify
from souk.operators.impute import fill_missing
from souk.plans.orders import repaired_orders
from souk.operators.rows import dedup_ignoring
from souk.sources.position import POSITION
from souk.sources.tables import read_table

MESSAGE = "review_comment_message"
REVIEW_COLUMNS = (
    "review_id",
    "order_id",
    "review_score",
    "review_comment_title",
    MESSAGE,
    "review_creation_date",
    "review_answer_timestamp",
)
ROW_LABEL = "review_id"


def label_reviews(reviews: DataFrame) -> DataFrame:
    """Fill NULL messages with the placeholder and add ``review_class``."""
    filled = fill_missing(reviews, {MESSAGE: NO_COMMENT})
    # The lower-cased text is projected once and shared by all keyword tests.
    lowered = filled.withColumn("_lowered", F.lower(MESSAGE))
    return lowered.withColumn("review_class", classify(MESSAGE, lowered="_lowered")).drop("_lowered")


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Labelled reviews without rows that repeat another apart from review_id.

    ``reviews`` must carry its input position.
    """
    kept = dedup_ignoring(label_reviews(reviews), [ROW_LABEL])
    return kept.select(*REVIEW_COLUMNS, "review_class")


def low_score_comments(labelled: DataFrame) -> DataFrame:
    """Message, class and score of one-star reviews whose message is not the placeholder."""
    return labelled.filter((F.col("review_score") == 1) & (F.col(MESSAGE) != F.lit(NO_COMMENT))).select(
        MESSAGE, "review_class", "review_score"
    )


def one_star_review_topics(labelled: DataFrame) -> DataFrame:
    """Number of commented one-star reviews per class."""
    return low_score_comments(labelled).groupBy("review_class").agg(F.count(F.lit(1)).alias("n_reviews"))


def review_class_by_score(cleaned: DataFrame) -> DataFrame:
    """Reviews per (score, class) and the class share within the score.

    The share divides by a window sum over the already aggregated table, which
    has one row per score and class.
    """
    counts = cleaned.groupBy("review_score", "review_class").agg(F.count(F.lit(1)).alias("n_reviews"))
    total = F.sum("n_reviews").over(Window.partitionBy("review_score"))
    return counts.withColumn("share", F.col("n_reviews") / total)


def review_class_counts(labelled: DataFrame) -> DataFrame:
    """Per class, the non-NULL values of each column other than the row label."""
    cols = [c for c in labelled.columns if c not in (ROW_LABEL, "review_class", POSITION)]
    return labelled.groupBy("review_class").agg(*[F.count(F.col(c)).alias(c) for c in cols])


US_PER_HOUR = 3_600_000_000


def review_delay_by_class(cleaned: DataFrame, repaired: DataFrame) -> DataFrame:
    """Per review class: reviews of delivered orders, how many of those orders came late,
    and the mean hours from delivery to the review's creation.

    ``cleaned`` is the cleaned reviews, ``repaired`` the repaired orders.  An
    order takes part when it is delivered with a delivery date (stored or
    imputed); it is late when delivered after its estimate.  The orders are
    reduced to one row per order_id before the join.  Reviews created before
    the delivery time are counted apart and weigh negatively on the mean, which
    is an exact microsecond mean truncated toward zero, shown in hours.
    """
    delivered_at = F.col("order_delivered_customer_date")
    late = micros_between("order_estimated_delivery_date", delivered_at) > 0
    per_order = (
        repaired.filter((F.col("order_status") == F.lit("delivered")) & delivered_at.isNotNull())
        .groupBy("order_id")
        .agg(F.max(delivered_at).alias("_delivered_at"), F.max(late).alias("_late"))
    )
    reviews = cleaned.select("order_id", "review_class", parse_timestamp("review_creation_date").alias("_created"))
    joined = reviews.join(per_order, "order_id")
    after_us = micros_between("_delivered_at", "_created")
    n_reviews = F.count(F.lit(1))
    n_late = F.count_if(F.col("_late"))
    return joined.groupBy("review_class").agg(
        n_reviews.alias("n_reviews"),
        n_late.alias("n_late_orders"),
        (n_late / n_reviews).alias("late_share"),
        (mean_micros(after_us).cast("double") / F.lit(float(US_PER_HOUR))).alias("mean_hours_after_delivery"),
        F.count_if(after_us < 0).alias("n_before_delivery"),
    )


# ---------------------------------------------------------------------------
# Jobs over tables stored under a root folder.


def _reviews(spark: SparkSession, root: str, position: bool = False) -> DataFrame:
    return read_table(spark, root, "reviews", position=position)


def clean_reviews_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_reviews(_reviews(spark, root, position=True))


def low_score_comments_job(spark: SparkSession, root: str) -> DataFrame:
    return low_score_comments(label_reviews(_reviews(spark, root)))


def one_star_review_topics_job(spark: SparkSession, root: str) -> DataFrame:
    return one_star_review_topics(label_reviews(_reviews(spark, root)))


def review_class_by_score_job(spark: SparkSession, root: str) -> DataFrame:
    return review_class_by_score(clean_reviews_job(spark, root))


def review_class_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return review_class_counts(label_reviews(_reviews(spark, root)))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables as views) stating what the
# order-independent queries above return; the tests compare both.

# Python's str.strip() white space, as an RE2 character class.
_SPACE_CLASS = r"[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _label_sql(message: str) -> str:
    from souk.functions.text import NO_COMMENT, OTHER, REVIEW_RULES

    stripped = f"regexp_replace({message}, '^{_SPACE_CLASS}+|{_SPACE_CLASS}+$', '', 'g')"
    parts = [
        f"CASE WHEN {message} IS NULL OR {stripped} = '' OR lower({stripped}) = 'no comment' THEN '{NO_COMMENT}'"
    ]
    for label, words in REVIEW_RULES:
        test = " OR ".join(f"contains(lower({message}), '{w}')" for w in words)
        parts.append(f"WHEN {test} THEN '{label}'")
    parts.append(f"ELSE '{OTHER}' END")
    return "\n  ".join(parts)


_LABELLED = f"""
WITH labelled AS (
  SELECT review_id, order_id, review_score, review_comment_title,
         coalesce(review_comment_message, 'No Comment') AS review_comment_message,
         review_creation_date, review_answer_timestamp,
         {_label_sql("coalesce(review_comment_message, 'No Comment')")} AS review_class
  FROM reviews)"""

LOW_SCORE_COMMENTS_SQL = f"""{_LABELLED}
SELECT review_comment_message, review_class, review_score FROM labelled
WHERE review_score = 1 AND review_comment_message <> 'No Comment'
"""

ONE_STAR_REVIEW_TOPICS_SQL = f"""{_LABELLED}
SELECT review_class, count(*) AS n_reviews FROM labelled
WHERE review_score = 1 AND review_comment_message <> 'No Comment'
GROUP BY review_class
"""

REVIEW_CLASS_COUNTS_SQL = f"""{_LABELLED}
SELECT review_class, count(order_id) AS order_id, count(review_score) AS review_score,
       count(review_comment_title) AS review_comment_title, count(review_comment_message) AS review_comment_message,
       count(review_creation_date) AS review_creation_date, count(review_answer_timestamp) AS review_answer_timestamp
FROM labelled GROUP BY review_class
"""

# Rows equal apart from review_id share score and class, so which copy is kept
# does not change these counts.
REVIEW_CLASS_BY_SCORE_SQL = f"""{_LABELLED},
kept AS (SELECT DISTINCT order_id, review_score, review_comment_title, review_comment_message,
                review_creation_date, review_answer_timestamp, review_class FROM labelled),
c AS (SELECT review_score, review_class, count(*) AS n_reviews FROM kept GROUP BY review_score, review_class)
SELECT review_score, review_class, n_reviews,
       n_reviews / sum(n_reviews) OVER (PARTITION BY review_score) AS share
FROM c
"""


def review_delay_by_class_job(spark: SparkSession, root: str) -> DataFrame:
    cleaned = clean_reviews(_reviews(spark, root, position=True))
    repaired = repaired_orders(
        read_table(spark, root, "purchases"), read_table(spark, root, "buyers", position=True)
    )
    return review_delay_by_class(cleaned, repaired)
