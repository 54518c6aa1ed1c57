"""The fetch-by-fetch fold, against a plain sequential walk.

The sequential version walks each page's fetches in order the way a single loader
process would; the Spark version resolves the cursor with windows and pointer
jumping. Fetches here are made up for the test: small key alphabets, empty keys
and unparsable items (None) on purpose.
"""

from __future__ import annotations

import datetime as dt
import random

from brandpulse.operators.incremental import apply_fetches, jump_levels

T0 = dt.datetime(2026, 1, 1)


def sequential(fetches, cursor, known):
    """fetches: list of (fetch_id, [key or None per feed position]) in order."""
    known = set(known)
    new = []
    for fetch_id, keys in fetches:
        first = keys[0] if keys and keys[0] is not None else ""
        present = [(p, k) for p, k in enumerate(keys) if k is not None]
        boundary = cursor == "" or any(k == cursor for _p, k in present)
        valid = [(p, k) for p, k in present if k != ""]
        cut = min((p for p, k in valid if k == cursor), default=None) if cursor != "" else None
        picked = [(p, k) for p, k in valid if (cut is None or p < cut) and k not in known]
        new += [(fetch_id, p, k) for p, k in picked]
        known |= {k for _p, k in picked}
        if first != "":
            known.add(first)
        if first != "" and boundary:
            cursor = first
    return new, cursor, known


def frames(spark, pages):
    """pages: {page: (cursor, known, [(fetch_id, keys)])}."""
    rows, state, known = [], [], []
    for page, (cursor, k0, fetches) in pages.items():
        state.append(("Facebook", page, cursor))
        known += [("Facebook", page, k) for k in k0]
        for i, (fetch_id, keys) in enumerate(fetches):
            for p, k in enumerate(keys):
                rows.append(("Facebook", page, fetch_id, p, T0 + dt.timedelta(hours=i), k))
    r = spark.createDataFrame(rows, "platform string, page string, fetch_id long, feed_pos int, "
                                    "fetched_at timestamp, post_key string")
    s = spark.createDataFrame(state, "platform string, page string, last_seen_post_id string")
    k = spark.createDataFrame(known, "platform string, page string, post_key string")
    return r, s, k


def run(spark, pages):
    outcome = apply_fetches(*frames(spark, pages))
    new = sorted((r.page, r.fetch_id, r.feed_pos, r.post_key) for r in outcome.new_items.collect())
    cursors = {r.page: r.last_seen_post_id for r in outcome.state.collect()}
    known = {}
    for r in outcome.known.collect():
        known.setdefault(r.page, set()).add(r.post_key)
    return new, cursors, known


def expected(pages):
    new, cursors, known = [], {}, {}
    for page, (cursor, k0, fetches) in pages.items():
        n, c, k = sequential(fetches, cursor, k0)
        new += [(page, f, p, key) for f, p, key in n]
        cursors[page] = c
        known[page] = k
    return sorted(new), cursors, known


# Single-fetch cursor cases with cursor c and known keys a, b, c (and d where
# the case says it is known):
# (fetch, new keys in order, next cursor).
CURSOR_CASES = {
    "normal": (["e", "d", "c", "b"], ["e", "d"], "e"),
    "nothing_new": (["c", "b", "a"], [], "c"),
    "gap": (["g", "f"], ["g", "f"], "c"),
    "pinned_on_top": (["c", "e", "d"], [], "c"),
    "known_inside": (["e", "d", "c"], ["e"], "e"),
    "empty_key_first": (["", "d", "c"], ["d"], "c"),
    "repeat_in_fetch": (["d", "d", "c"], ["d", "d"], "d"),
}


def test_cursor_cases(spark):
    pages = {name: ("c", ["a", "b", "c"] + (["d"] if name == "known_inside" else []), [(100 + i, keys)])
             for i, (name, (keys, _n, _c)) in enumerate(CURSOR_CASES.items())}
    pages["first_run"] = ("", [], [(200, ["c", "b", "a"])])
    pages["first_run_empty_first"] = ("", [], [(201, ["", "b", "a"])])
    new, cursors, _known = run(spark, pages)
    for name, (_keys, want_new, want_cursor) in CURSOR_CASES.items():
        assert [k for p, _f, _pos, k in new if p == name] == want_new, name
        assert cursors[name] == want_cursor, name
    assert [k for p, _f, _pos, k in new if p == "first_run"] == ["c", "b", "a"]
    assert cursors["first_run"] == "c"
    assert [k for p, _f, _pos, k in new if p == "first_run_empty_first"] == ["b", "a"]
    assert cursors["first_run_empty_first"] == ""


def random_pages(seed, n_pages=24):
    rng = random.Random(seed)
    alphabet = ["a", "b", "c", "d", "e", "f", "g", "h"]
    pages = {}
    fetch_id = 1
    for i in range(n_pages):
        fetches = []
        for _ in range(rng.randint(0, 9)):
            keys = [rng.choice(alphabet + ["", None]) if rng.random() < 0.2 else rng.choice(alphabet)
                    for _ in range(rng.randint(1, 5))]
            fetches.append((fetch_id, keys))
            fetch_id += 1
        cursor = rng.choice(["", "a", "b", "z"])
        known = rng.sample(alphabet, rng.randint(0, 3))
        pages[f"p{i}"] = (cursor, known, fetches)
    return pages


def test_fold_matches_sequential_walk(spark):
    for seed in (1, 2):
        pages = random_pages(seed)
        got_new, got_cursors, got_known = run(spark, pages)
        want_new, want_cursors, want_known = expected(pages)
        assert got_new == want_new
        assert {p: got_cursors.get(p) for p in pages} == want_cursors
        assert {p: got_known.get(p, set()) for p in pages} == want_known


def test_jump_levels_cover_chains():
    for n in range(0, 300):
        assert 2 ** jump_levels(n) > n
