"""What customers write in their reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.functions.numbers import percent_of

# A letter of any script with the letters and combining marks behind it.
WORD = r"\p{L}[\p{L}\p{M}]*"
LOW_SCORE = 2


def low_review_words(reviews: DataFrame) -> DataFrame:
    """Every word of the review messages with the share of low scores among the reviews that use it.

    A review counts once for a word, however often it stands in the message. Reviews without score or message don't count.
    """
    words = F.array_distinct(F.transform(F.regexp_extract_all("review_comment_message", F.lit(WORD), F.lit(0)), F.lower))
    used = reviews.where(F.col("review_score").isNotNull()).select(
        F.explode(words).alias("word"), (F.col("review_score") <= LOW_SCORE).alias("low")
    )
    counts = used.groupBy("word").agg(F.count("*").alias("reviews"), F.count_if("low").alias("low_reviews"))
    return counts.withColumn("low_share", percent_of("low_reviews", "reviews"))
