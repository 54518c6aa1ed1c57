"""Report arithmetic on small made-up star tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from brandpulse.operators import reports, star

FACT = "post_id long, brand_id int, campaign_id int, date_key int, likes long, shares long, comments_count long, platform string"
COMMENTS = "comment_id string, post_id long, date_key int, author_username string, customer_intent string, comment_likes int, platform string"


def test_avg_likes_per_post(spark):
    fact = spark.createDataFrame([(1, 1, 1, 20260101, 2, 0, 0, "Facebook"), (2, 1, 1, 20260101, 3, 0, 0, "Facebook"),
                                  (3, 2, 1, 20260101, 10, 0, 0, "Facebook"), (4, 2, 1, 20260101, None, 0, 0, "Facebook")],
                                 FACT)
    brands = spark.createDataFrame([(1, "A"), (2, "B")], "brand_id int, brand_name string")
    got = {r.brand_name: r.avg_likes_per_post for r in reports.top_brands(fact, brands).collect()}
    assert got == {"A": 3, "B": 5}


def test_average_is_rounded_once(spark):
    rows = [(7_499_999, 3_000_000, 2), (5, 2, 3), (-5, 2, -3), (0, 4, 0), (None, 4, None)]
    df = spark.createDataFrame(rows, "total long, posts long, want int")
    got = df.select("want", reports.avg_per_post(F.col("total"), F.col("posts")).alias("got")).collect()
    assert all(r.got == r.want for r in got)


def test_campaign_fan_out(spark):
    fact = spark.createDataFrame([(1, 1, 1, 20260101, 10, 0, 1, "Facebook"), (2, 1, 1, 20260101, 5, 0, 1, "Facebook")],
                                 FACT)
    comments = spark.createDataFrame([(f"c{i}", 1, 20260101, "u", "Sales Inquiry", 0, "Facebook") for i in range(3)],
                                     COMMENTS)
    campaigns = spark.createDataFrame([(1, "X")], "campaign_id int, campaign_category string")
    inflated = reports.campaign_performance(fact, campaigns, comments, fan_out=True).first()
    corrected = reports.campaign_performance(fact, campaigns, comments, fan_out=False).first()
    assert (inflated.total_posts, inflated.total_likes, inflated.sales_inquiries) == (2, 35, 3)
    assert (corrected.total_likes, corrected.total_comments) == (15, 2)


def test_rolling_frames(spark):
    dates = star.dim_date(spark)
    fact = spark.createDataFrame([(i, 1, 1, dk, likes, 0, 0, "Facebook") for i, (dk, likes) in
                                  enumerate([(20260115, 10), (20260215, 15), (20260515, 21), (20260615, 30)])], FACT)
    brands = spark.createDataFrame([(1, "A")], "brand_id int, brand_name string")
    rows_frame = [r.rolling_3month_avg_likes for r in reports.monthly_trend(fact, brands, dates, "rows").collect()]
    months = [r.rolling_3month_avg_likes for r in reports.monthly_trend(fact, brands, dates, "months").collect()]
    assert rows_frame == [10, 12, 15, 22]
    assert months == [10, 12, 21, 25]


def test_calendar(spark):
    cal = {r.date_key: r for r in star.dim_date(spark).collect()}
    assert len(cal) == 1826
    assert cal[20260103].is_weekend == "true" and cal[20260105].is_weekend == "false"
    assert cal[20260701].season == "Summer" and cal[20260701].month_name == "July"
    first_day = {r.date_key: r for r in star.dim_date(spark, season_from="start").collect()}
    assert first_day[20260701].season == "Winter"
