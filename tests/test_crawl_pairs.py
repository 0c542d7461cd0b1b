"""Crawl pair jobs checked against a brute-force comparison of every pair.

Signatures come from the library's own signature operator, which is checked
separately against reference SQL and the JVM MurmurHash3. What is tested here
is the pairing: which files meet, per crawl or per root, in which order, and at
which threshold.
"""

import itertools

import numpy as np

from nearcopy.plans import crawls


def _brute(items, min_match):
    """``{(group, a, b): matches}`` over every pair ``a < b`` of each group."""
    groups = {}
    for group, key, sig in items:
        groups.setdefault(group, []).append((key, np.asarray(sig)))
    out = {}
    for group, members in groups.items():
        members.sort(key=lambda m: m[0])
        for (ka, sa), (kb, sb) in itertools.combinations(members, 2):
            m = int((sa == sb).sum())
            if m >= min_match:
                out[(group, ka, kb)] = m
    return out


def test_pairwise_similarity_is_every_pair_within_each_crawl(spark, mid_dir):
    loaded = crawls.load_texts(spark, mid_dir).select("scan_id", "rel_path", "entry_id", "text")
    sigs = crawls._signed(loaded).select("scan_id", "rel_path", "signature").collect()
    want = _brute([(r.scan_id, r.rel_path, r.signature) for r in sigs], 0)
    got = crawls.pairwise_similarity(spark, mid_dir).collect()
    assert {(r.scan_id, r.path_a, r.path_b): r.matches for r in got} == want
    assert all(abs(r.similarity - r.matches / 100) < 1e-12 for r in got)


def test_root_near_duplicates_keep_shingleless_files(spark, mid_dir):
    current = crawls._current_signed(spark, mid_dir).select("root", "rel_path", "signature").collect()
    want = _brute([(r.root, r.rel_path, r.signature) for r in current], 80)
    got = crawls.root_near_duplicates(spark, mid_dir).collect()
    assert {(r.root, r.path_a, r.path_b): r.matches for r in got} == want


def test_global_near_duplicates_leave_out_shingleless_files(spark, mid_dir):
    current = crawls._current_signed(spark, mid_dir).filter("has_shingles").select("entry_id", "signature").collect()
    want = _brute([(None, r.entry_id, r.signature) for r in current], 80)
    got = crawls.global_near_duplicates(spark, mid_dir).collect()
    assert {(None, r.entry_a, r.entry_b): r.matches for r in got} == want


def test_duplicate_rate_by_root_counts_files_in_pairs(spark, mid_dir):
    current = crawls._current_signed(spark, mid_dir).select("root", "rel_path", "signature", "text").collect()
    pairs = _brute([(r.root, r.rel_path, r.signature) for r in current], 80)
    involved = {(g, a) for g, a, _ in pairs} | {(g, b) for g, _, b in pairs}
    files, nbytes = {}, {}
    for r in current:
        files[r.root] = files.get(r.root, 0) + 1
        nbytes[r.root] = nbytes.get(r.root, 0) + len(r.text.encode("utf-8"))
    got = {r.root: r for r in crawls.duplicate_rate_by_root(spark, mid_dir).collect()}
    assert set(got) == set(files)
    for root, row in got.items():
        with_dup = sum(1 for g, _ in involved if g == root)
        assert (row.files, row.with_duplicate, row.bytes) == (files[root], with_dup, nbytes[root])
        assert abs(row.duplicate_share - with_dup / files[root]) < 1e-12


def test_folder_copies_count_files_with_a_near_duplicate_elsewhere(spark, mid_dir):
    current = crawls._current_signed(spark, mid_dir).filter("has_shingles").select("entry_id", "root", "rel_path", "signature")
    files = {r.entry_id: r for r in current.collect()}
    folder = {i: (r.root, r.rel_path.rpartition("/")[0]) for i, r in files.items()}
    copied = {}
    for _, a, b in _brute([(None, i, r.signature) for i, r in files.items()], 80):
        for x, y in ((a, b), (b, a)):
            if folder[x] != folder[y]:
                copied.setdefault((*folder[x], *folder[y]), set()).add(x)
    sizes = {f: list(folder.values()).count(f) for f in folder.values()}
    got = crawls.folder_copies(spark, mid_dir).collect()
    assert {tuple(r)[:6] for r in got} == {(*k, sizes[k[:2]], len(v)) for k, v in copied.items()} and len(got) == len(copied)


def test_root_reports_are_text_folders(spark, small_dir, scratch):
    crawls.write_root_reports(spark, small_dir, f"{scratch}/roots")
    read = spark.read.text(f"{scratch}/roots").groupBy("root").count().collect()
    want = crawls.root_similarity_report(spark, small_dir).groupBy("root").count().collect()
    assert sorted(map(tuple, read)) == sorted(map(tuple, want)) and want


def test_origins_of_clusters_that_span_roots(spark, mid_dir):
    placed = {r.entry_id: (r.root, r.rel_path) for r in crawls.merge_corpora(spark, mid_dir).collect()}
    modified = {r.entry_id: r.modified_at for r in crawls._files(spark, mid_dir).select("entry_id", "modified_at").collect()}
    clusters = {i: {i} for i in placed}
    for pair in crawls.global_near_duplicates(spark, mid_dir).collect():
        if clusters[pair.entry_a] is not clusters[pair.entry_b]:
            clusters[pair.entry_a] |= clusters[pair.entry_b]
            for i in clusters[pair.entry_b]:
                clusters[i] = clusters[pair.entry_a]
    want = set()
    for members in clusters.values():
        roots = {placed[i][0] for i in members}
        if len(roots) > 1:
            first = min(members, key=lambda i: (modified[i], i))
            want.add((min(members), *placed[first], first, modified[first], len(members), len(roots)))
    assert set(map(tuple, crawls.cross_root_copy_origin(spark, mid_dir).collect())) == want and want


def test_change_feed_gaps_equal_a_search_for_the_last_event(spark, mid_dir):
    files = {r.entry_id: r for r in crawls._files(spark, mid_dir).select("entry_id", "listed_at", "content").collect()}
    events = {}
    for e in {r.event_id: r for r in crawls.read_table(spark, mid_dir, "file_events").collect()}.values():
        events.setdefault((e.root.rstrip("/"), e.rel_path), []).append(e)
    want = {}
    for r in crawls.load_texts(spark, mid_dir).select("root", "rel_path", "entry_id").collect():
        listed = files[r.entry_id]
        past = [e for e in events.get((r.root, r.rel_path), []) if e.occurred_at <= listed.listed_at]
        last = max(past, key=lambda e: (e.occurred_at, e.event_id), default=None)
        if last is None:
            state = 4
        elif last.action.lower() == "deleted":
            state = 3
        else:
            state = 1 if last.entry_id in files and files[last.entry_id].content == listed.content else 2
        counts = want.setdefault(r.root, [0] * 5)
        counts[0] += 1
        counts[state] += 1
    got = {r.root: list(r)[1:] for r in crawls.change_feed_gaps(spark, mid_dir).collect()}
    assert got == want and all(any(c[i] for c in want.values()) for i in (1, 4))
