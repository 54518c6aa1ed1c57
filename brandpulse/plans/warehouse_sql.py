"""DuckDB SQL for the warehouse jobs: classifiers, cleaning, the star and reports.

Written straight from the definitions (the report over the literal one-to-many
join, labels as CASE chains), so it checks the Spark plans, which aggregate
before joining."""

# The warehouse campaign rules as a CASE over the text expression {t}.
CAMPAIGN_CASE = """CASE
  WHEN contains(upper({t}), 'SALE') OR contains(upper({t}), '% OFF') THEN 'Promotional Sale'
  WHEN contains(upper({t}), 'EID') THEN 'Eid Collection'
  WHEN contains(upper({t}), 'RAMADAN') OR contains(upper({t}), 'RAMAZAN') THEN 'Ramadan Edit'
  WHEN contains(upper({t}), 'SUMMER') OR contains(upper({t}), 'LAWN') THEN 'Summer Lawn'
  WHEN contains(upper({t}), 'WINTER') OR contains(upper({t}), 'KHADDAR') THEN 'Winter Collection'
  WHEN contains(upper({t}), 'PRET') OR contains(upper({t}), 'READY TO WEAR') THEN 'Ready to Wear'
  WHEN contains(upper({t}), 'UNSTITCHED') THEN 'Unstitched Collection'
  ELSE 'Core Brand Campaign' END"""

CAMPAIGN_FB_EXT_CASE = """CASE
  WHEN contains(upper({t}), 'SALE') OR contains(upper({t}), '% OFF') OR contains(upper({t}), 'REDUCTION')
       OR contains(upper({t}), 'CLEARANCE') THEN 'Promotional Sale'
  WHEN contains(upper({t}), 'EID') THEN 'Eid Collection'
  WHEN contains(upper({t}), 'RAMADAN') OR contains(upper({t}), 'RAMAZAN') THEN 'Ramadan Edit'
  WHEN contains(upper({t}), 'SUMMER') OR contains(upper({t}), 'LAWN') THEN 'Summer Lawn'
  WHEN contains(upper({t}), 'SPRING') THEN 'Spring Collection'
  WHEN contains(upper({t}), 'WINTER') OR contains(upper({t}), 'KHADDAR') OR contains(upper({t}), 'VELVET')
       OR contains(upper({t}), 'LINEN') THEN 'Winter Collection'
  WHEN contains(upper({t}), 'PRET') OR contains(upper({t}), 'READY TO WEAR') OR contains(upper({t}), 'FUSION')
       THEN 'Ready to Wear / Pret'
  WHEN contains(upper({t}), 'UNSTITCHED') THEN 'Unstitched Collection'
  ELSE 'Core Collection / Brand Campaign' END"""

CAMPAIGN_IG_EXT_CASE = """CASE
  WHEN contains(upper({t}), 'SALE') OR contains(upper({t}), '% OFF') OR contains(upper({t}), 'REDUCTION')
       OR contains(upper({t}), 'CLEARANCE') THEN 'Promotional Sale'
  WHEN contains(upper({t}), 'EID') OR contains(upper({t}), 'EIDMUBARAK') THEN 'Eid Collection'
  WHEN contains(upper({t}), 'RAMADAN') OR contains(upper({t}), 'RAMAZAN') OR contains(upper({t}), 'IFTAR')
       OR contains(upper({t}), 'IFTAARI') THEN 'Ramadan Edit'
  WHEN contains(upper({t}), 'SUMMER') OR contains(upper({t}), 'LAWN') OR contains(upper({t}), 'SS’26')
       OR contains(upper({t}), 'SS''26') OR contains(upper({t}), 'SPRING') THEN 'Spring/Summer Collection'
  WHEN contains(upper({t}), 'WINTER') OR contains(upper({t}), 'KHADDAR') OR contains(upper({t}), 'VELVET')
       OR contains(upper({t}), 'LINEN') THEN 'Winter Collection'
  WHEN contains(upper({t}), 'FORMAL') OR contains(upper({t}), 'KHAAS') OR contains(upper({t}), 'CHIFFON')
       THEN 'Formals / Luxury'
  WHEN contains(upper({t}), 'PRET') OR contains(upper({t}), 'READY TO WEAR') OR contains(upper({t}), 'FUSION')
       THEN 'Ready to Wear / Pret'
  WHEN contains(upper({t}), 'UNSTITCHED') OR contains(upper({t}), 'CHIKANKARI') THEN 'Unstitched Collection'
  ELSE 'Core Collection / Brand Campaign' END"""

INTENT_CASE = """CASE
  WHEN contains(upper({t}), 'THANK YOU FOR REACHING') OR contains(upper({t}), 'INBOX US') THEN 'Brand Reply'
  WHEN contains(upper({t}), 'FRAUD') OR contains(upper({t}), 'WORST') OR contains(upper({t}), 'SCAM')
       OR contains(upper({t}), 'LATE') OR contains(upper({t}), 'DELIVERY') OR contains(upper({t}), 'SHIPMENT')
       OR contains(upper({t}), 'REFUND') THEN 'Customer Complaint'
  WHEN contains(upper({t}), 'PRICE') OR contains(upper({t}), 'HOW MUCH') OR contains(upper({t}), 'ORDER')
       OR contains(upper({t}), 'LINK') OR contains(upper({t}), 'DM') THEN 'Sales Inquiry'
  WHEN contains(upper({t}), 'RESTOCK') OR contains(upper({t}), 'SOLD OUT') OR contains(upper({t}), 'AVAILABLE')
       THEN 'Restock Request'
  WHEN contains(upper({t}), 'BEAUTIFUL') OR contains(upper({t}), 'LOVE') OR contains(upper({t}), 'NICE')
       THEN 'Positive Engagement'
  ELSE 'General Comment' END"""

INTENT_EXT_CASE = """CASE
  WHEN contains(upper({t}), 'THANK YOU FOR REACHING') OR contains(upper({t}), 'APOLOGIES')
       OR contains(upper({t}), 'HERE IS THE LINK') OR contains(upper({t}), 'INBOX US') THEN 'Brand Reply'
  WHEN contains(upper({t}), 'DONT ORDER') OR contains(upper({t}), 'MONTH') OR contains(upper({t}), 'FRAUD')
       OR contains(upper({t}), 'WORST') OR contains(upper({t}), 'SCAM') OR contains(upper({t}), 'DEFECTED')
       OR contains(upper({t}), 'LATE') OR contains(upper({t}), 'NOT RECEIVED') THEN 'Customer Complaint / Escalation'
  WHEN contains(upper({t}), 'PRICE') OR contains(upper({t}), 'PP') OR contains(upper({t}), 'HOW MUCH')
       OR contains(upper({t}), 'ORDER') OR contains(upper({t}), 'LINK') OR contains(upper({t}), 'CODE')
       THEN 'Sales Lead / Inquiry'
  WHEN contains(upper({t}), 'RESTOCK') OR contains(upper({t}), 'SOLD OUT') OR contains(upper({t}), 'AVAILABLE')
       THEN 'Restock Request'
  WHEN contains(upper({t}), 'QURAN') OR contains(upper({t}), 'AC SERVICE') OR contains(upper({t}), 'FOLLOW MY PAGE')
       OR contains(upper({t}), 'VINES.STORE') THEN 'Spam / Bot'
  WHEN contains(upper({t}), 'BEAUTIFUL') OR contains(upper({t}), 'NICE') OR contains(upper({t}), 'AWESOME')
       OR contains(upper({t}), 'LOVE') OR contains({t}, chr(128525)) OR contains({t}, chr(10084) || chr(65039))
       OR contains({t}, chr(128293)) THEN 'Positive Engagement'
  ELSE 'General Comment' END"""

IG_TEXT = "(coalesce(caption, '') || ' ' || coalesce(hashtags, ''))"


def exact_bigint(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '-?[0-9]+') THEN TRY_CAST({c} AS BIGINT) END)"


def id_bigint(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '[0-9]+') THEN TRY_CAST({c} AS BIGINT) END)"


def date_key(c: str) -> str:
    d = f"(CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(substr({c}, 1, 10) AS DATE) END)"
    return f"CAST(year({d}) * 10000 + month({d}) * 100 + day({d}) AS INTEGER)"


def local_ts(c: str) -> str:
    return (f"(CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN TRY_CAST(replace(substr({c}, 1, 19), 'T', ' ') AS TIMESTAMP) END)")


def clean_likes(c: str) -> str:
    return (f"coalesce(CASE WHEN regexp_full_match(trim({c}), '-?[0-9]+(\\.[0-9]+)?') "
            f"THEN TRY_CAST(round(TRY_CAST(trim({c}) AS DECIMAL(38,18)), 0) AS INTEGER) END, 0)")


STAR = f"""
conformed AS (
  SELECT platform, page, {id_bigint('post_id')} AS post_id,
         {CAMPAIGN_CASE.format(t='post_text')} AS campaign_category,
         {date_key('posted_at')} AS date_key, likes, shares, comments_count
  FROM staged_fb_posts
  UNION ALL
  SELECT platform, page, {id_bigint('post_id')},
         {CAMPAIGN_CASE.format(t=IG_TEXT)}, {date_key('posted_at')}, likes, 0, comments_count
  FROM staged_ig_posts),
dim_brand AS (
  SELECT CAST(row_number() OVER (ORDER BY page) AS INTEGER) AS brand_id, page AS brand_name
  FROM (SELECT DISTINCT page FROM (SELECT page FROM staged_fb_posts UNION ALL SELECT page FROM staged_ig_posts)
        WHERE page IS NOT NULL)),
dim_campaign AS (
  SELECT CAST(row_number() OVER (ORDER BY campaign_category) AS INTEGER) AS campaign_id, campaign_category
  FROM (SELECT DISTINCT campaign_category FROM conformed)),
fact_posts AS (
  SELECT c.post_id, b.brand_id, k.campaign_id, c.date_key, c.likes, c.shares, c.comments_count, c.platform
  FROM conformed c JOIN dim_brand b ON c.page = b.brand_name
  JOIN dim_campaign k ON c.campaign_category = k.campaign_category),
dim_comments AS (
  SELECT comment_id_treated AS comment_id, {id_bigint("regexp_replace(post_id, '\\.0$', '')")} AS post_id,
         {date_key('comment_date')} AS date_key, lower(comment_author) AS author_username,
         {INTENT_CASE.format(t='comment_text')} AS customer_intent, {clean_likes('comment_likes')} AS comment_likes,
         platform
  FROM staged_fb_comments
  WHERE comment_text IS NOT NULL AND comment_text <> '' AND comment_date IS NOT NULL
  UNION ALL
  SELECT comment_id, {id_bigint("regexp_replace(post_id, '\\.0$', '')")}, {date_key('comment_posted_at')},
         lower(author_username), {INTENT_CASE.format(t='comment_text')},
         coalesce(TRY_CAST(comment_likes AS INTEGER), 0), platform
  FROM staged_ig_comments
  WHERE comment_text IS NOT NULL AND comment_text <> '' AND comment_posted_at IS NOT NULL),
dim_date AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
         CAST(day(d) AS INTEGER) AS day_num, CAST(month(d) AS INTEGER) AS month_num,
         strftime(d, '%B') AS month_name, CAST(quarter(d) AS INTEGER) AS quarter, CAST(year(d) AS INTEGER) AS year,
         CASE WHEN isodow(d) >= 6 THEN 'true' ELSE 'false' END AS is_weekend,
         CASE WHEN month(d) IN (3, 4, 5) THEN 'Spring' WHEN month(d) IN (6, 7, 8) THEN 'Summer'
              WHEN month(d) IN (9, 10, 11) THEN 'Autumn' ELSE 'Winter' END AS season
  FROM range(DATE '2026-01-01', DATE '2030-12-31' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d))
"""


def with_star(body: str) -> str:
    return f"WITH {STAR.strip()}\n{body}"


def _labelled(texts: str, case: str, label: str) -> str:
    return f"SELECT platform, text, {case.format(t='text')} AS {label} FROM (SELECT DISTINCT platform, text FROM ({texts}))"


POST_TEXTS = (f"SELECT 'Facebook' AS platform, post_text AS text FROM staged_fb_posts "
              f"UNION ALL SELECT 'Instagram', {IG_TEXT} FROM staged_ig_posts")
COMMENT_TEXTS = ("SELECT 'Facebook' AS platform, comment_text AS text FROM staged_fb_comments "
                 "UNION ALL SELECT 'Instagram', comment_text FROM staged_ig_comments")

CLASSIFY_CAMPAIGN_SQL = _labelled(POST_TEXTS, CAMPAIGN_CASE, "campaign_category")
CLASSIFY_CAMPAIGN_FB_EXT_SQL = _labelled("SELECT 'Facebook' AS platform, post_text AS text FROM staged_fb_posts",
                                         CAMPAIGN_FB_EXT_CASE, "campaign_category")
CLASSIFY_CAMPAIGN_IG_EXT_SQL = _labelled(f"SELECT 'Instagram' AS platform, {IG_TEXT} AS text FROM staged_ig_posts",
                                         CAMPAIGN_IG_EXT_CASE, "campaign_category")
CLASSIFY_INTENT_SQL = _labelled(COMMENT_TEXTS, INTENT_CASE, "customer_intent")
CLASSIFY_INTENT_EXT_SQL = _labelled(COMMENT_TEXTS, INTENT_EXT_CASE, "customer_intent")

CLASSIFY_POST_TYPE_SQL = """
SELECT post_url, CASE WHEN contains(lower(post_url), 'post') THEN 'post'
                      WHEN contains(lower(post_url), 'reel') THEN 'reel' END AS post_type
FROM (SELECT DISTINCT post_url FROM staged_fb_posts)"""

CLEAN_LIKE_COUNTS_SQL = f"""
SELECT value, {clean_likes('value')} AS likes
FROM (SELECT DISTINCT comment_likes AS value FROM staged_fb_comments)"""

FILTER_VALID_COMMENTS_SQL = """
SELECT 'Facebook' AS platform, count(*) AS rows_in,
       count(*) FILTER (WHERE comment_text IS NOT NULL AND comment_text <> '' AND comment_date IS NOT NULL) AS kept,
       count(*) FILTER (WHERE comment_text IS NULL OR comment_text = '') AS no_text,
       count(*) FILTER (WHERE comment_text IS NOT NULL AND comment_text <> '' AND comment_date IS NULL) AS no_date
FROM staged_fb_comments
UNION ALL
SELECT 'Instagram', count(*),
       count(*) FILTER (WHERE comment_text IS NOT NULL AND comment_text <> '' AND comment_posted_at IS NOT NULL),
       count(*) FILTER (WHERE comment_text IS NULL OR comment_text = ''),
       count(*) FILTER (WHERE comment_text IS NOT NULL AND comment_text <> '' AND comment_posted_at IS NULL)
FROM staged_ig_comments"""

PARSE_DATE_KEYS_SQL = f"""
SELECT value, {date_key('value')} AS date_key, {local_ts('value')} AS local_ts
FROM (SELECT DISTINCT value FROM (
  SELECT posted_at AS value FROM staged_fb_posts UNION ALL SELECT posted_at FROM staged_ig_posts
  UNION ALL SELECT comment_date FROM staged_fb_comments UNION ALL SELECT comment_posted_at FROM staged_ig_comments)
  WHERE value IS NOT NULL)"""

DIM_BRAND_SQL = with_star("SELECT * FROM dim_brand")
DIM_CAMPAIGN_SQL = with_star("SELECT * FROM dim_campaign")
DIM_DATE_SQL = with_star("SELECT * FROM dim_date")
FACT_POSTS_SQL = with_star("SELECT * FROM fact_posts")
DIM_COMMENTS_SQL = with_star("SELECT * FROM dim_comments")

TOP_BRANDS_SQL = with_star("""
SELECT b.brand_name, count(*) AS total_posts, CAST(sum(f.likes) AS BIGINT) AS total_likes,
       CAST(sum(f.shares) AS BIGINT) AS total_shares, CAST(sum(f.comments_count) AS BIGINT) AS total_comments,
       CAST(round(sum(f.likes) * 1.0 / count(*), 0) AS INTEGER) AS avg_likes_per_post
FROM fact_posts f JOIN dim_brand b ON f.brand_id = b.brand_id
GROUP BY b.brand_name
ORDER BY total_likes DESC NULLS LAST, b.brand_name
LIMIT 3""")

_INTENT_COUNTS = """
       count(CASE WHEN d.customer_intent = 'Sales Inquiry' THEN 1 END) AS sales_inquiries,
       count(CASE WHEN d.customer_intent = 'Restock Request' THEN 1 END) AS restock_requests,
       count(CASE WHEN d.customer_intent = 'Customer Complaint' THEN 1 END) AS complaints,
       count(CASE WHEN d.customer_intent = 'Positive Engagement' THEN 1 END) AS positive"""

CAMPAIGN_PERFORMANCE_SQL = with_star(f"""
SELECT c.campaign_category, count(DISTINCT f.post_id) AS total_posts, CAST(sum(f.likes) AS BIGINT) AS total_likes,
       CAST(sum(f.comments_count) AS BIGINT) AS total_comments,{_INTENT_COUNTS}
FROM fact_posts f JOIN dim_campaign c ON f.campaign_id = c.campaign_id
LEFT JOIN dim_comments d ON f.post_id = d.post_id
GROUP BY c.campaign_category
ORDER BY total_likes DESC NULLS LAST, c.campaign_category""")

CAMPAIGN_PERFORMANCE_CORRECTED_SQL = with_star(f"""
, per_row AS (SELECT row_number() OVER () AS rid, * FROM fact_posts)
SELECT c.campaign_category, count(DISTINCT f.post_id) AS total_posts,
       CAST((SELECT sum(p.likes) FROM per_row p WHERE p.campaign_id = c.campaign_id) AS BIGINT) AS total_likes,
       CAST((SELECT sum(p.comments_count) FROM per_row p WHERE p.campaign_id = c.campaign_id) AS BIGINT)
         AS total_comments,{_INTENT_COUNTS}
FROM per_row f JOIN dim_campaign c ON f.campaign_id = c.campaign_id
LEFT JOIN dim_comments d ON f.post_id = d.post_id
GROUP BY c.campaign_category, c.campaign_id
ORDER BY total_likes DESC NULLS LAST, c.campaign_category""".replace("WITH ", "", 0))

_MONTHLY = """
, monthly AS (
  SELECT b.brand_name, d.year, d.month_num, d.month_name, count(*) AS posts_count,
         CAST(sum(f.likes) AS BIGINT) AS monthly_likes, CAST(sum(f.comments_count) AS BIGINT) AS monthly_comments
  FROM fact_posts f JOIN dim_brand b ON f.brand_id = b.brand_id JOIN dim_date d ON f.date_key = d.date_key
  GROUP BY b.brand_name, d.year, d.month_num, d.month_name)
"""

MONTHLY_TREND_SQL = with_star(_MONTHLY + """
SELECT *, CAST(trunc(sum(monthly_likes) OVER w / count(monthly_likes) OVER w) AS BIGINT) AS rolling_3month_avg_likes
FROM monthly
WINDOW w AS (PARTITION BY brand_name ORDER BY year, month_num ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
ORDER BY brand_name, year, month_num""")

MONTHLY_TREND_MONTHS_SQL = with_star(_MONTHLY + """
SELECT m.*, (SELECT CAST(trunc(sum(x.monthly_likes) / count(x.monthly_likes)) AS BIGINT) FROM monthly x
             WHERE x.brand_name = m.brand_name
               AND x.year * 12 + x.month_num BETWEEN m.year * 12 + m.month_num - 2 AND m.year * 12 + m.month_num)
         AS rolling_3month_avg_likes
FROM monthly m
ORDER BY brand_name, year, month_num""")

PLATFORM_MONTHLY_ENGAGEMENT_SQL = with_star("""
SELECT f.platform, d.year, d.month_num, count(*) AS posts, CAST(sum(f.likes) AS BIGINT) AS likes,
       CAST(sum(f.shares) AS BIGINT) AS shares, CAST(sum(f.comments_count) AS BIGINT) AS comments,
       CAST(sum(f.likes) AS DOUBLE) / count(*) AS avg_likes
FROM fact_posts f JOIN dim_date d ON f.date_key = d.date_key
GROUP BY f.platform, d.year, d.month_num
ORDER BY f.platform, d.year, d.month_num""")

COMMENTS_PER_POST_SQL = with_star("""
SELECT f.post_id, count(*) AS fact_rows,
       (SELECT count(*) FROM dim_comments c WHERE c.post_id = f.post_id) AS comment_rows
FROM fact_posts f WHERE f.post_id IS NOT NULL GROUP BY f.post_id""")

BRAND_INTENT_MIX_SQL = with_star("""
, joined AS (
  SELECT b.brand_name, c.customer_intent
  FROM dim_comments c JOIN (SELECT DISTINCT post_id, brand_id FROM fact_posts) p ON c.post_id = p.post_id
  JOIN dim_brand b ON p.brand_id = b.brand_id)
SELECT brand_name, customer_intent, count(*) AS comments,
       count(*) * 1.0 / sum(count(*)) OVER (PARTITION BY brand_name) AS share
FROM joined GROUP BY brand_name, customer_intent""")

COMMENTER_ACTIVITY_SQL = with_star("""
, c AS (SELECT * FROM dim_comments WHERE author_username IS NOT NULL AND author_username <> 'unknown')
SELECT author_username, count(*) AS comments, count(DISTINCT post_id) AS posts,
       (SELECT count(DISTINCT f.brand_id) FROM fact_posts f
         WHERE f.post_id IN (SELECT x.post_id FROM c x WHERE x.author_username = c.author_username)) AS brands,
       count(*) FILTER (WHERE customer_intent = 'Customer Complaint') AS complaints,
       count(*) FILTER (WHERE customer_intent = 'Sales Inquiry') AS sales_inquiries,
       min(date_key) AS first_date_key, max(date_key) AS last_date_key
FROM c GROUP BY author_username""")

CONFORM_POSTS_SQL = f"""
SELECT platform, page, {id_bigint('post_id')} AS post_id, {CAMPAIGN_CASE.format(t='post_text')} AS campaign_category,
       {date_key('posted_at')} AS date_key, likes, shares, comments_count, {local_ts('posted_at')} AS posted_at,
       {local_ts('scraped_at')} AS scraped_at
FROM staged_fb_posts
UNION ALL
SELECT platform, page, {id_bigint('post_id')}, {CAMPAIGN_CASE.format(t=IG_TEXT)}, {date_key('posted_at')}, likes,
       0, comments_count, {local_ts('posted_at')}, {local_ts('scraped_at')}
FROM staged_ig_posts"""

CONFORM_COMMENTS_SQL = with_star("SELECT * FROM dim_comments")

ORACLES = {
    "classify_campaign": CLASSIFY_CAMPAIGN_SQL,
    "classify_campaign_fb_ext": CLASSIFY_CAMPAIGN_FB_EXT_SQL,
    "classify_campaign_ig_ext": CLASSIFY_CAMPAIGN_IG_EXT_SQL,
    "classify_intent": CLASSIFY_INTENT_SQL,
    "classify_intent_ext": CLASSIFY_INTENT_EXT_SQL,
    "classify_post_type": CLASSIFY_POST_TYPE_SQL,
    "clean_like_counts": CLEAN_LIKE_COUNTS_SQL,
    "filter_valid_comments": FILTER_VALID_COMMENTS_SQL,
    "parse_date_keys": PARSE_DATE_KEYS_SQL,
    "conform_posts": CONFORM_POSTS_SQL,
    "conform_comments": CONFORM_COMMENTS_SQL,
    "dim_brand": DIM_BRAND_SQL,
    "dim_campaign": DIM_CAMPAIGN_SQL,
    "dim_date": DIM_DATE_SQL,
    "fact_posts": FACT_POSTS_SQL,
    "dim_comments": DIM_COMMENTS_SQL,
    "top_brands": TOP_BRANDS_SQL,
    "campaign_performance": CAMPAIGN_PERFORMANCE_SQL,
    "campaign_performance_corrected": CAMPAIGN_PERFORMANCE_CORRECTED_SQL,
    "monthly_trend": MONTHLY_TREND_SQL,
    "monthly_trend_months": MONTHLY_TREND_MONTHS_SQL,
    "platform_monthly_engagement": PLATFORM_MONTHLY_ENGAGEMENT_SQL,
    "comments_per_post": COMMENTS_PER_POST_SQL,
    "brand_intent_mix": BRAND_INTENT_MIX_SQL,
    "commenter_activity": COMMENTER_ACTIVITY_SQL,
}
