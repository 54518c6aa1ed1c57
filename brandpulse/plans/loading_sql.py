"""DuckDB SQL for the loader-state jobs."""

from brandpulse.plans.landing_sql import POST_KEYS_SQL

NORMALIZED = """
normalized AS (
  SELECT coalesce(r.platform, s.platform) AS platform, coalesce(r.page, s.page) AS page, false AS completed,
         coalesce(s.posts_scraped, 0) AS posts_scraped, coalesce(s.comments_scraped, 0) AS comments_scraped,
         coalesce(s.last_seen_post_id, '') AS last_seen_post_id, s.last_scraped_at, r.page IS NOT NULL AS in_registry
  FROM (SELECT DISTINCT platform, page FROM brand_pages) r
  FULL OUTER JOIN (SELECT DISTINCT ON (platform, page) * FROM page_state) s
    ON r.platform = s.platform AND r.page = s.page)"""

STORED = """
stored AS (
  SELECT 'Facebook' AS platform, page, coalesce(nullif(post_id, ''), nullif(post_url, '')) AS post_key,
         batch_id, feed_pos FROM staged_fb_posts
  UNION ALL
  SELECT 'Instagram', page, coalesce(nullif(post_id, ''), nullif(short_code, ''), nullif(post_url, '')),
         batch_id, feed_pos FROM staged_ig_posts),
existing AS (
  SELECT platform, page, post_key, arg_min(batch_id, (batch_id, feed_pos)) AS first_batch_id,
         arg_min(feed_pos, (batch_id, feed_pos)) AS first_feed_pos, count(*) AS stored_rows
  FROM stored WHERE post_key IS NOT NULL GROUP BY platform, page, post_key)"""

SEEDED = f"""
{NORMALIZED},
{STORED},
known AS (
  SELECT DISTINCT k.platform, k.page, k.post_key FROM (
    SELECT platform, page, post_key FROM seen_keys UNION ALL SELECT platform, page, post_key FROM existing) k
  JOIN normalized n ON n.platform = k.platform AND n.page = k.page),
first_key AS (
  SELECT platform, page, arg_min(post_key, (first_batch_id, first_feed_pos, post_key)) AS fk
  FROM existing GROUP BY platform, page),
seeded AS (
  SELECT n.platform, n.page,
         CASE WHEN f.fk IS NOT NULL AND n.last_seen_post_id = '' THEN f.fk ELSE n.last_seen_post_id END
           AS last_seen_post_id,
         CASE WHEN f.fk IS NOT NULL THEN greatest(n.posts_scraped, coalesce(c.n, 0)) ELSE n.posts_scraped END
           AS posts_scraped,
         coalesce(c.n, 0) AS known_keys
  FROM normalized n LEFT JOIN first_key f ON n.platform = f.platform AND n.page = f.page
  LEFT JOIN (SELECT platform, page, count(*) AS n FROM known GROUP BY platform, page) c
    ON n.platform = c.platform AND n.page = c.page)"""

NORMALIZE_STATE_SQL = f"WITH {NORMALIZED.strip()} SELECT * FROM normalized"
EXISTING_KEYS_SQL = f"WITH {STORED.strip()} SELECT * FROM existing"
SEED_STATE_SQL = f"WITH {SEEDED.strip()} SELECT * FROM seeded"

KEYS = f"keys AS ({POST_KEYS_SQL})"

SELECT_NEW_POSTS_SQL = f"""
WITH {SEEDED.strip()}, {KEYS},
withcut AS (
  SELECT k.*, (SELECT min(k2.feed_pos) FROM keys k2
               WHERE k2.platform = k.platform AND k2.fetch_id = k.fetch_id AND coalesce(s.last_seen_post_id, '') <> ''
                 AND k2.post_key = s.last_seen_post_id) AS cut
  FROM keys k LEFT JOIN seeded s ON k.platform = s.platform AND k.page = s.page
  WHERE k.post_key <> '')
SELECT platform, page, fetch_id, feed_pos, post_key FROM withcut w
WHERE (cut IS NULL OR feed_pos < cut)
  AND NOT EXISTS (SELECT 1 FROM known x WHERE x.platform = w.platform AND x.page = w.page AND x.post_key = w.post_key)"""

SELECT_NEW_POSTS_UNPINNED_SQL = f"""
WITH {SEEDED.strip()}, {KEYS}
SELECT platform, page, fetch_id, feed_pos, post_key FROM keys w
WHERE post_key <> ''
  AND NOT EXISTS (SELECT 1 FROM known x WHERE x.platform = w.platform AND x.page = w.page AND x.post_key = w.post_key)"""

BOUNDARY_FOUND_SQL = f"""
WITH {SEEDED.strip()}, {KEYS},
fetches AS (SELECT DISTINCT 'Facebook' AS platform, page, fetch_id FROM fb_post_items
            UNION SELECT DISTINCT 'Instagram', page, fetch_id FROM ig_post_items)
SELECT f.platform, f.page, f.fetch_id, coalesce(s.last_seen_post_id, '') AS cursor,
       coalesce(s.last_seen_post_id, '') = '' OR EXISTS (
         SELECT 1 FROM keys k WHERE k.platform = f.platform AND k.fetch_id = f.fetch_id AND k.page = f.page
           AND k.post_key = s.last_seen_post_id) AS boundary_found
FROM fetches f LEFT JOIN seeded s ON f.platform = s.platform AND f.page = s.page"""

EXCLUDE_SEEN_SQL = f"""
WITH {KEYS}
SELECT platform, page, fetch_id, feed_pos, post_key FROM keys k
WHERE post_key <> '' AND NOT EXISTS (
  SELECT 1 FROM seen_keys s WHERE s.platform = k.platform AND s.page = k.page AND s.post_key = k.post_key)"""

PENDING_PAGES_SQL = """
SELECT r.platform, r.page, r.url, s.platform IS NOT NULL AS state_found
FROM (SELECT platform, page, min(url) AS url FROM brand_pages GROUP BY platform, page) r
LEFT JOIN (SELECT platform, page, bool_or(coalesce(completed, false)) AS done FROM page_state GROUP BY platform, page) s
  ON r.platform = s.platform AND r.page = s.page
WHERE NOT coalesce(s.done, false)"""

ADD_BACKFILL_COUNTS_SQL = """
SELECT s.platform, s.page, coalesce(a.added, 0) AS added, coalesce(s.comments_scraped, 0) + coalesce(a.added, 0)
         AS comments_scraped
FROM page_state s LEFT JOIN (
  SELECT platform, page, count(*) AS added FROM staged_fb_comments
  WHERE regexp_full_match(scraped_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  GROUP BY platform, page) a ON s.platform = a.platform AND s.page = a.page"""

BRAND_PAGE_REGISTRY_SQL = """
SELECT platform, page, CASE WHEN url LIKE '%/' THEN url ELSE url || '/' END AS url,
       CAST(count(*) OVER (PARTITION BY page) AS INTEGER) AS platforms_of_brand, added_at
FROM (SELECT platform, page, min(url) AS url, min(added_at) AS added_at FROM brand_pages GROUP BY platform, page)"""

POST_ORDINALS_SQL = """
SELECT platform, page, post_id, batch_id, feed_pos,
       row_number() OVER (PARTITION BY platform, page ORDER BY batch_id, feed_pos) - 1 AS ordinal
FROM staged_fb_posts"""

BACKFILL_WORKLIST_SQL = f"""
WITH o AS ({POST_ORDINALS_SQL}),
p AS (SELECT page FROM staged_fb_posts GROUP BY page ORDER BY count(*) DESC, page LIMIT 1)
SELECT ordinal, post_id, (SELECT post_url FROM staged_fb_posts s WHERE s.batch_id = o.batch_id
                          AND s.feed_pos = o.feed_pos AND s.page = o.page LIMIT 1) AS post_url, batch_id, feed_pos,
       coalesce((SELECT post_url FROM staged_fb_posts s WHERE s.batch_id = o.batch_id
                 AND s.feed_pos = o.feed_pos AND s.page = o.page LIMIT 1), '') <> '' AS has_url
FROM o WHERE page = (SELECT page FROM p) AND ordinal >= 33"""

UNCOMMENTED_POSTS_SQL = """
WITH p AS (SELECT * FROM staged_fb_posts WHERE post_id IS NOT NULL AND post_id <> ''),
agg AS (SELECT post_id, max(comments_count) AS comments_count, count(*) AS stored_rows,
               arg_max(page, (scraped_at, batch_id)) AS page, arg_max(post_url, (scraped_at, batch_id)) AS post_url
        FROM p GROUP BY post_id)
SELECT post_id, page, post_url, comments_count, stored_rows FROM agg
WHERE comments_count > 0
  AND post_id NOT IN (SELECT regexp_replace(post_id, '\\.0$', '') FROM staged_fb_comments WHERE post_id IS NOT NULL)"""

ORACLES = {
    "normalize_state": NORMALIZE_STATE_SQL,
    "existing_keys": EXISTING_KEYS_SQL,
    "seed_state": SEED_STATE_SQL,
    "select_new_posts": SELECT_NEW_POSTS_SQL,
    "select_new_posts_unpinned": SELECT_NEW_POSTS_UNPINNED_SQL,
    "boundary_found": BOUNDARY_FOUND_SQL,
    "exclude_seen": EXCLUDE_SEEN_SQL,
    "pending_pages": PENDING_PAGES_SQL,
    "add_backfill_counts": ADD_BACKFILL_COUNTS_SQL,
    "brand_page_registry": BRAND_PAGE_REGISTRY_SQL,
    "uncommented_posts": UNCOMMENTED_POSTS_SQL,
    "post_ordinals": POST_ORDINALS_SQL,
    "backfill_worklist": BACKFILL_WORKLIST_SQL,
}
