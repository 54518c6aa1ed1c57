"""DuckDB SQL for the landing jobs: item parsing, flattening, keys and limits."""


def js(key: str) -> str:
    """A top-level item value as text (JSON null and absent keys give NULL)."""
    return f"json_extract_string(CASE WHEN json_valid(item) THEN item END, '$.\"{key}\"')"


def ne(e: str) -> str:
    return f"nullif({e}, '')"


def count_or_zero(e: str) -> str:
    return (f"coalesce(CASE WHEN regexp_full_match(trim({e}), '-?[0-9]+(\\.[0-9]+)?') "
            f"THEN TRY_CAST(round(TRY_CAST(trim({e}) AS DECIMAL(38,18)), 0) AS BIGINT) END, 0)")


def nonzero(e: str) -> str:
    return f"nullif({count_or_zero(e)}, 0)"


PARSED = ("(CASE WHEN json_valid(item) THEN json_type(item) = 'OBJECT' AND trim(item) LIKE '{%}' "
          "ELSE false END)")

FLATTEN_FB_POSTS_SQL = f"""
SELECT fetch_id, feed_pos, 'Facebook' AS platform, page,
       coalesce({js('url')}, '') AS post_url,
       coalesce({ne(js('postId'))}, {ne(js('id'))}, '') AS post_id,
       coalesce(CASE WHEN {js('time')} NOT IN ('', '0') THEN {js('time')} END,
                CASE WHEN {js('timestamp')} NOT IN ('', '0') THEN {js('timestamp')} END, '') AS posted_at,
       substr(coalesce({js('text')}, ''), 1, 500) AS post_text,
       {count_or_zero(js('likes'))} AS likes, {count_or_zero(js('shares'))} AS shares,
       {count_or_zero(js('comments'))} AS comments_count, fetched_at AS scraped_at
FROM fb_post_items WHERE {PARSED}"""

FLATTEN_FB_COMMENTS_SQL = f"""
SELECT fetch_id, feed_pos, 'Facebook' AS platform, page, post_url,
       coalesce({ne(js('commentId'))}, {ne(js('id'))}, '') AS comment_id,
       coalesce({ne(js('profileName'))}, {ne(js('author'))}, 'Unknown') AS comment_author,
       coalesce({ne(js('date'))}, '') AS comment_date,
       substr(coalesce({js('text')}, ''), 1, 500) AS comment_text,
       coalesce({nonzero(js('likesCount'))}, {nonzero(js('likes'))}, 0) AS comment_likes,
       fetched_at AS scraped_at
FROM fb_comment_items WHERE {PARSED}"""

FLATTEN_IG_POSTS_SQL = f"""
SELECT fetch_id, feed_pos, 'Instagram' AS platform, page,
       coalesce({js('id')}, '') AS post_id, coalesce({js('url')}, '') AS post_url,
       coalesce({js('shortCode')}, '') AS short_code, coalesce({js('type')}, '') AS type,
       substr(coalesce({js('caption')}, ''), 1, 1000) AS caption,
       coalesce(array_to_string(CAST(json_extract(item, '$.hashtags') AS VARCHAR[]), ', '), '') AS hashtags,
       coalesce(array_to_string(CAST(json_extract(item, '$.mentions') AS VARCHAR[]), ', '), '') AS mentions,
       coalesce({ne(js('timestamp'))}, '') AS posted_at,
       {count_or_zero(js('likesCount'))} AS likes, {count_or_zero(js('commentsCount'))} AS comments_count,
       coalesce({js('ownerFullName')}, '') AS owner_name, coalesce({js('ownerUsername')}, '') AS owner_username,
       coalesce({js('ownerId')}, '') AS owner_id,
       CAST(coalesce(json_array_length(item, '$.images'), 0) AS BIGINT) AS image_count,
       coalesce(json_extract_string(item, '$.images[0]'), '') AS first_image_url,
       coalesce(lower({js('isCommentsDisabled')}) = 'true', false) AS comments_disabled,
       CAST(coalesce(json_array_length(item, '$.childPosts'), 0) AS BIGINT) AS child_posts_count,
       coalesce({js('firstComment')}, '') AS first_comment, fetched_at AS scraped_at
FROM ig_post_items WHERE {PARSED}"""


def _c(key: str) -> str:
    return f"json_extract_string(c, '$.\"{key}\"')"


IG_COMMENTS_BASE = f"""
WITH posts AS (
  SELECT fetch_id, feed_pos, page, fetched_at, coalesce({js('id')}, '') AS post_id,
         coalesce({js('url')}, '') AS post_url, json_extract(item, '$.latestComments') AS arr
  FROM ig_post_items WHERE {PARSED}),
exploded AS (
  SELECT fetch_id, feed_pos, page, fetched_at, post_id, post_url, CAST(i - 1 AS INTEGER) AS comment_pos,
         json_extract(arr, '$[' || (i - 1) || ']') AS c
  FROM posts, range(1, CAST(coalesce(json_array_length(arr), 0) AS BIGINT) + 1) t(i)
  WHERE json_type(arr) = 'ARRAY')
"""

_COMMON = f"""substr(coalesce({_c('text')}, ''), 1, 1000) AS comment_text"""
_TAIL = f"""coalesce(lower(json_extract_string(c, '$.owner.is_verified')) = 'true', false) AS is_verified,
       coalesce(lower(json_extract_string(c, '$.owner.is_private')) = 'true', false) AS is_private,
       {count_or_zero(_c('likesCount'))} AS comment_likes, {count_or_zero(_c('repliesCount'))} AS replies_count,
       coalesce({_c('timestamp')}, '') AS comment_posted_at, fetched_at AS scraped_at"""

EXPLODE_IG_COMMENTS_SQL = IG_COMMENTS_BASE + f"""
SELECT fetch_id, feed_pos, comment_pos, 'Instagram' AS platform, page, post_id, post_url,
       coalesce({_c('id')}, post_id || '_comment_' || comment_pos) AS comment_id,
       coalesce({_c('commentUrl')}, '') AS comment_url, {_COMMON},
       coalesce(nullif(json_extract_string(c, '$.owner.username'), ''), {_c('ownerUsername')}, 'Unknown')
         AS author_username,
       coalesce(json_extract_string(c, '$.owner.full_name'), '') AS author_full_name,
       coalesce(json_extract_string(c, '$.owner.id'), {_c('ownerId')}, '') AS author_id,
       coalesce(json_extract_string(c, '$.owner.fbid_v2'), '') AS author_fbid,
       coalesce(nullif(json_extract_string(c, '$.owner.profile_pic_url'), ''), {_c('ownerProfilePicUrl')}, '')
         AS author_profile_pic_url,
       {_TAIL}
FROM exploded"""

EXPLODE_IG_COMMENTS_REFRESH_SQL = IG_COMMENTS_BASE + f"""
SELECT fetch_id, feed_pos, comment_pos, 'Instagram' AS platform, page, post_id, post_url,
       coalesce({_c('id')}, '') AS comment_id,
       'https://www.instagram.example/p/' || post_id || '#comment_' || coalesce({_c('id')}, '') AS comment_url,
       {_COMMON},
       coalesce({_c('ownerUsername')}, '') AS author_username,
       coalesce(nullif(json_extract_string(c, '$.owner.full_name'), ''), json_extract_string(c, '$.owner.username'), '')
         AS author_full_name,
       coalesce(json_extract_string(c, '$.owner.id'), {_c('ownerUsername')}, '') AS author_id,
       coalesce(json_extract_string(c, '$.owner.fbid_v2'), '') AS author_fbid,
       coalesce({_c('ownerProfilePicUrl')}, '') AS author_profile_pic_url,
       {_TAIL}
FROM exploded"""

POST_KEYS_SQL = f"""
SELECT 'Facebook' AS platform, page, fetch_id, feed_pos,
       coalesce({ne(js('postId'))}, {ne(js('id'))}, {ne(js('url'))}, '') AS post_key
FROM fb_post_items WHERE {PARSED}
UNION ALL
SELECT 'Instagram', page, fetch_id, feed_pos, coalesce({ne(js('id'))}, {ne(js('shortCode'))}, {ne(js('url'))}, '')
FROM ig_post_items WHERE {PARSED}"""

POSTS_ELIGIBLE_FOR_COMMENTS_SQL = f"""
SELECT 'Facebook' AS platform, fetch_id, feed_pos, coalesce({ne(js('postId'))}, {ne(js('id'))}, '') AS post_id,
       coalesce({js('url')}, '') AS post_url, coalesce({js('url')}, '') <> '' AS eligible
FROM fb_post_items WHERE {PARSED}
UNION ALL
SELECT 'Instagram', fetch_id, feed_pos, coalesce({js('id')}, ''), coalesce({js('url')}, ''),
       coalesce({js('url')}, '') <> '' AND coalesce({js('id')}, '') <> ''
FROM ig_post_items WHERE {PARSED}"""

ATTACH_PARENT_POST_SQL = f"""
WITH parents AS (
  SELECT DISTINCT coalesce({js('url')}, '') AS post_url, coalesce({ne(js('postId'))}, {ne(js('id'))}, '') AS post_id,
         page AS post_page
  FROM fb_post_items WHERE {PARSED})
SELECT c.fetch_id, c.feed_pos, c.post_url, p.post_id, p.post_page, c.page AS comment_page
FROM fb_comment_items c JOIN parents p ON c.post_url = p.post_url
WHERE p.post_url <> '' AND p.post_id <> ''"""

CAP_FEED_SQL = """
SELECT * FROM (
  SELECT 'fb_post' AS kind, fetch_id, feed_pos, page,
         CAST(row_number() OVER (PARTITION BY fetch_id ORDER BY feed_pos) - 1 AS INTEGER) AS rank FROM fb_post_items
  UNION ALL
  SELECT 'ig_post', fetch_id, feed_pos, page,
         CAST(row_number() OVER (PARTITION BY fetch_id ORDER BY feed_pos) - 1 AS INTEGER) FROM ig_post_items
  UNION ALL
  SELECT 'fb_comment', fetch_id, feed_pos, page,
         CAST(row_number() OVER (PARTITION BY fetch_id ORDER BY feed_pos) - 1 AS INTEGER) FROM fb_comment_items)
WHERE (kind = 'fb_comment' AND rank < 50) OR (kind <> 'fb_comment' AND rank < 10)"""

LATEST_POST_METRICS_SQL = f"""
WITH s AS (
  SELECT 'Facebook' AS platform, page, fetch_id, feed_pos, fetched_at,
         coalesce({ne(js('postId'))}, {ne(js('id'))}, {ne(js('url'))}, '') AS post_key,
         {count_or_zero(js('likes'))} AS likes, {count_or_zero(js('comments'))} AS comments_count
  FROM fb_post_items WHERE {PARSED}
  UNION ALL
  SELECT 'Instagram', page, fetch_id, feed_pos, fetched_at,
         coalesce({ne(js('id'))}, {ne(js('shortCode'))}, {ne(js('url'))}, ''),
         {count_or_zero(js('likesCount'))}, {count_or_zero(js('commentsCount'))}
  FROM ig_post_items WHERE {PARSED}),
r AS (SELECT *, row_number() OVER (PARTITION BY platform, page, post_key
                                   ORDER BY fetched_at DESC, fetch_id DESC, feed_pos ASC) AS rn,
             count(*) OVER (PARTITION BY platform, page, post_key) AS sightings,
             min(fetched_at) OVER (PARTITION BY platform, page, post_key) AS first_seen_at,
             max(fetched_at) OVER (PARTITION BY platform, page, post_key) AS last_seen_at
      FROM s WHERE post_key <> '')
SELECT platform, page, post_key, sightings, first_seen_at, last_seen_at, likes, comments_count FROM r WHERE rn = 1"""

READ_RAW_ITEMS_SQL = f"""
SELECT 'fb_post' AS kind, fetch_id, feed_pos, page, fetched_at, coalesce({PARSED}, false) AS parsed FROM fb_post_items
UNION ALL
SELECT 'ig_post', fetch_id, feed_pos, page, fetched_at, coalesce({PARSED}, false) FROM ig_post_items
UNION ALL
SELECT 'fb_comment', fetch_id, feed_pos, page, fetched_at, coalesce({PARSED}, false) FROM fb_comment_items"""

ORACLES = {
}
