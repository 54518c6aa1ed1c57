"""DuckDB SQL for the checks, enrichment, dedupe and load-summary jobs."""

from brandpulse.plans.warehouse_sql import (CAMPAIGN_FB_EXT_CASE, CAMPAIGN_IG_EXT_CASE, IG_TEXT, INTENT_EXT_CASE,
                                            exact_bigint, id_bigint, local_ts, with_star)

_NOT_NULL = (("dim_date", "date_key"), ("dim_brand", "brand_id"), ("dim_campaign", "campaign_id"),
             ("fact_posts", "post_id"), ("fact_posts", "brand_id"), ("fact_posts", "campaign_id"),
             ("fact_posts", "date_key"), ("dim_comments", "comment_id"), ("dim_comments", "post_id"))
_PK = (("dim_date", "date_key"), ("dim_brand", "brand_id"), ("dim_campaign", "campaign_id"),
       ("fact_posts", "post_id"), ("dim_comments", "comment_id"))
_FK = (("FK_Posts_Brand", "fact_posts", "brand_id", "dim_brand", "brand_id"),
       ("FK_Posts_Campaign", "fact_posts", "campaign_id", "dim_campaign", "campaign_id"),
       ("FK_Posts_Date", "fact_posts", "date_key", "dim_date", "date_key"),
       ("FK_Comments_Post", "dim_comments", "post_id", "fact_posts", "post_id"))


def _too_long(t: str, c: str) -> str:
    return "count(*) FILTER (WHERE length(comment_id) > 100)" if (t, c) == ("dim_comments", "comment_id") else "0"


CHECK_NOT_NULL_SQL = with_star("\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
    f"CAST({_too_long(t, c)} AS BIGINT) AS too_long FROM {t}" for t, c in _NOT_NULL))

CHECK_PRIMARY_KEYS_SQL = with_star("\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS repeated_values, "
    f"CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus_rows "
    f"FROM (SELECT {c}, count(*) AS n FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)"
    for t, c in _PK))

CHECK_FOREIGN_KEYS_SQL = with_star("\nUNION ALL\n".join(
    f"SELECT '{n}' AS fk_name, count(*) AS orphan_rows, count(DISTINCT {cc}) AS orphan_values FROM {ct} "
    f"WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {pt} WHERE {pc} IS NOT NULL)"
    for n, ct, cc, pt, pc in _FK))

RELATIONSHIP_REPORT_SQL = with_star("\nUNION ALL\n".join(
    f"SELECT '{n}' AS fk_name, '{ct}' AS parent_table, '{cc}' AS parent_column, '{pt}' AS referenced_table, "
    f"'{pc}' AS referenced_column, count(*) AS orphan_rows FROM {ct} "
    f"WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {pt} WHERE {pc} IS NOT NULL)"
    for n, ct, cc, pt, pc in _FK))

TABLE_ROW_COUNTS_SQL = with_star("\nUNION ALL\n".join(
    f"SELECT '{label}' AS table_name, count(*) AS row_count FROM {t}"
    for t, label in (("dim_date", "Dim_Date"), ("dim_brand", "Dim_Brand"), ("dim_campaign", "Dim_Campaign"),
                     ("fact_posts", "Fact_Posts"), ("dim_comments", "Dim_Comments"))))

WAREHOUSE_BUILD_SQL = with_star("\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in ("dim_date", "dim_brand", "dim_campaign", "fact_posts", "dim_comments")))

WAREHOUSE_CHECKS_SQL = with_star("\nUNION ALL\n".join(
    [f"SELECT 'not_null' AS \"check\", '{t}' AS table_name, '{c}' AS column_name, "
     f"count(*) FILTER (WHERE {c} IS NULL) AS violations FROM {t}" for t, c in _NOT_NULL]
    + [f"SELECT 'primary_key', '{t}', '{c}', CAST(coalesce(sum(n), 0) AS BIGINT) "
       f"FROM (SELECT {c}, count(*) AS n FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)"
       for t, c in _PK]
    + [f"SELECT 'foreign_key', '{ct}', '{cc}', count(*) FROM {ct} "
       f"WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {pt} WHERE {pc} IS NOT NULL)"
       for _n, ct, cc, pt, pc in _FK]
    + ["SELECT 'max_length', 'dim_comments', 'comment_id', count(*) FILTER (WHERE length(comment_id) > 100) "
       "FROM dim_comments"]))


def _bigint_fails(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} <> '' AND {exact_bigint(c)} IS NULL)"


def _ts_fails(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} <> '' AND {local_ts(c)} IS NULL)"


_CASTS = (("staged_fb_posts", "post_id", "bigint"), ("staged_fb_comments", "post_id", "bigint"),
          ("staged_ig_posts", "post_id", "bigint"), ("staged_ig_comments", "post_id", "bigint"),
          ("staged_ig_comments", "comment_id", "bigint"), ("staged_fb_comments", "comment_likes", "bigint"),
          ("staged_fb_posts", "posted_at", "timestamp_ntz"), ("staged_ig_posts", "posted_at", "timestamp_ntz"),
          ("staged_fb_comments", "comment_date", "timestamp_ntz"),
          ("staged_ig_comments", "comment_posted_at", "timestamp_ntz"))


def _fails(t: str, c: str, target: str) -> str:
    col = f"replace({c}, '''', '')" if (t, c) == ("staged_ig_comments", "comment_id") else c
    return _bigint_fails(col) if target == "bigint" else _ts_fails(col)


CONVERSION_ERRORS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{target}' AS target_type, "
    f"count(*) FILTER (WHERE {_fails(t, c, target)}) AS failures FROM {t}" for t, c, target in _CASTS)

ENRICH_FB_POSTS_SQL = f"""
SELECT platform, page, post_url, post_id, {local_ts('posted_at')} AS posted_at, post_text, likes, shares,
       comments_count, {local_ts('scraped_at')} AS scraped_at,
       CASE WHEN contains(lower(post_url), 'post') THEN 'post' WHEN contains(lower(post_url), 'reel') THEN 'reel' END
         AS post_type,
       {CAMPAIGN_FB_EXT_CASE.format(t='post_text')} AS campaign_category
FROM staged_fb_posts"""

ENRICH_IG_POSTS_SQL = f"""
SELECT platform, page, {id_bigint('post_id')} AS post_id, post_url, short_code, type, caption, hashtags, mentions,
       {local_ts('posted_at')} AS posted_at, likes, comments_count, owner_name, owner_username, owner_id, image_count,
       first_image_url, comments_disabled, child_posts_count, first_comment, {local_ts('scraped_at')} AS scraped_at,
       upper({IG_TEXT}) AS combined_text, {CAMPAIGN_IG_EXT_CASE.format(t=IG_TEXT)} AS campaign_category
FROM staged_ig_posts"""

ENRICH_FB_COMMENTS_SQL = f"""
SELECT platform, page, post_id, comment_id_treated, comment_author, {local_ts('comment_date')} AS comment_date,
       comment_text, {exact_bigint('comment_likes')} AS comment_likes, {local_ts('scraped_at')} AS scraped_at,
       {INTENT_EXT_CASE.format(t='comment_text')} AS comment_intent
FROM staged_fb_comments"""

ENRICH_IG_COMMENTS_SQL = f"""
SELECT platform, page, {id_bigint('post_id')} AS post_id, post_url,
       {exact_bigint("replace(comment_id, '''', '')")} AS comment_id, comment_text, author_username, author_id,
       author_profile_pic_url, is_verified, is_private, comment_likes, replies_count,
       {local_ts('comment_posted_at')} AS comment_posted_at, {local_ts('scraped_at')} AS scraped_at,
       {INTENT_EXT_CASE.format(t='comment_text')} AS customer_intent
FROM staged_ig_comments"""

ENRICHMENT_BUILD_SQL = """
SELECT 'enrich_fb_posts' AS table_name, count(*) AS row_count FROM staged_fb_posts
UNION ALL SELECT 'enrich_ig_posts', count(*) FROM staged_ig_posts
UNION ALL SELECT 'enrich_fb_comments', count(*) FROM staged_fb_comments
UNION ALL SELECT 'enrich_ig_comments', count(*) FROM staged_ig_comments"""

# A load time as an instant: the local backfill form is at +05:00.
_INSTANT = ("(CASE WHEN regexp_full_match(scraped_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
            "THEN TRY_CAST(replace(scraped_at, ' ', 'T') || '+05:00' AS TIMESTAMPTZ) "
            "ELSE TRY_CAST(scraped_at AS TIMESTAMPTZ) END)")

DEDUPE_STAGED_POSTS_SQL = f"""
WITH r AS (
  SELECT platform, post_id, page, post_url, posted_at, likes, comments_count, scraped_at, batch_id, feed_pos
  FROM staged_fb_posts
  UNION ALL
  SELECT platform, post_id, page, post_url, posted_at, likes, comments_count, scraped_at, batch_id, feed_pos
  FROM staged_ig_posts),
k AS (SELECT *, row_number() OVER (PARTITION BY platform, post_id
                                   ORDER BY {_INSTANT} DESC NULLS LAST, batch_id DESC, feed_pos ASC) AS rn,
             count(*) OVER (PARTITION BY platform, post_id) AS copies
      FROM r WHERE post_id IS NOT NULL AND post_id <> '')
SELECT platform, post_id, page, post_url, posted_at, likes, comments_count, scraped_at, batch_id, feed_pos, copies
FROM k WHERE rn = 1"""

DEDUPE_STAGED_COMMENTS_SQL = f"""
WITH r AS (
  SELECT platform, comment_id_treated AS comment_id, page, post_id, comment_text, scraped_at, batch_id, feed_pos
  FROM staged_fb_comments
  UNION ALL
  SELECT platform, replace(comment_id, '''', ''), page, post_id, comment_text, scraped_at, batch_id, feed_pos
  FROM staged_ig_comments),
k AS (SELECT *, row_number() OVER (PARTITION BY platform, comment_id
                                   ORDER BY {_INSTANT} DESC NULLS LAST, batch_id DESC, feed_pos ASC) AS rn,
             count(*) OVER (PARTITION BY platform, comment_id) AS copies
      FROM r WHERE comment_id IS NOT NULL AND comment_id <> '')
SELECT platform, comment_id, page, post_id, comment_text, scraped_at, batch_id, copies FROM k WHERE rn = 1"""

LOAD_SUMMARY_SQL = """
WITH r AS (
  SELECT 'Facebook' AS platform, 'post' AS kind, batch_id FROM staged_fb_posts
  UNION ALL SELECT 'Facebook', 'comment', batch_id FROM staged_fb_comments
  UNION ALL SELECT 'Instagram', 'post', batch_id FROM staged_ig_posts
  UNION ALL SELECT 'Instagram', 'comment', batch_id FROM staged_ig_comments)
SELECT platform, count(*) FILTER (WHERE kind = 'post') AS posts, count(*) FILTER (WHERE kind = 'comment') AS comments,
       count(DISTINCT batch_id) AS batches FROM r GROUP BY platform
UNION ALL
SELECT NULL, count(*) FILTER (WHERE kind = 'post'), count(*) FILTER (WHERE kind = 'comment'), count(DISTINCT batch_id)
FROM r"""

ORACLES = {
    "check_not_null": CHECK_NOT_NULL_SQL,
    "check_primary_keys": CHECK_PRIMARY_KEYS_SQL,
    "check_foreign_keys": CHECK_FOREIGN_KEYS_SQL,
    "relationship_report": RELATIONSHIP_REPORT_SQL,
    "table_row_counts": TABLE_ROW_COUNTS_SQL,
    "warehouse_build": WAREHOUSE_BUILD_SQL,
    "warehouse_checks": WAREHOUSE_CHECKS_SQL,
    "conversion_errors": CONVERSION_ERRORS_SQL,
    "enrich_fb_posts": ENRICH_FB_POSTS_SQL,
    "enrich_ig_posts": ENRICH_IG_POSTS_SQL,
    "enrich_fb_comments": ENRICH_FB_COMMENTS_SQL,
    "enrich_ig_comments": ENRICH_IG_COMMENTS_SQL,
    "enrichment_build": ENRICHMENT_BUILD_SQL,
    "dedupe_staged_posts": DEDUPE_STAGED_POSTS_SQL,
    "dedupe_staged_comments": DEDUPE_STAGED_COMMENTS_SQL,
    "load_summary": LOAD_SUMMARY_SQL,
}
