"""Sequential reference models of the load rules, written row by row in plain Python."""

from __future__ import annotations

import math

import pandas as pd


def _missing(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v))


def greedy_first_writer(rows, keys):
    """Accept rows in order unless an earlier accepted row shares any key value."""
    seen = {k: set() for k in keys}
    out = []
    for r in rows:
        if any(_missing(r[k]) for k in keys):
            continue
        if any(r[k] in seen[k] for k in keys):
            continue
        for k in keys:
            seen[k].add(r[k])
        out.append(r)
    return out


def artists_model(song_records: pd.DataFrame, taken_ids=(), taken_names=()):
    rows = []
    for r in song_records.sort_values("file_path", kind="stable").to_dict("records"):
        lat, lon = r["artist_latitude"], r["artist_longitude"]
        if _missing(r["artist_id"]) or _missing(r["artist_name"]):
            continue
        if not (_missing(lat) or -90 <= lat <= 90) or not (_missing(lon) or -180 <= lon <= 180):
            continue
        if r["artist_id"] in taken_ids or r["artist_name"] in taken_names:
            continue
        rows.append({"artist_id": r["artist_id"], "name": r["artist_name"]})
    return greedy_first_writer(rows, ["artist_id", "name"])


def songs_model(song_records: pd.DataFrame, artist_ids: set, taken_ids=(), taken_titles=()):
    rows = []
    for r in song_records.sort_values("file_path", kind="stable").to_dict("records"):
        if _missing(r["song_id"]) or _missing(r["title"]) or _missing(r["duration"]) or not r["duration"] > 0:
            continue
        if r["artist_id"] not in artist_ids:
            continue
        if r["song_id"] in taken_ids or r["title"] in taken_titles:
            continue
        rows.append({"song_id": r["song_id"], "title": r["title"], "artist_id": r["artist_id"],
                     "duration": r["duration"]})
    return greedy_first_writer(rows, ["song_id", "title"])


def components_model(pairs):
    """Union-find over (node, label) pairs; returns node -> smallest node in its component."""
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_label = {}
    for node, label in pairs:
        parent.setdefault(node, node)
        if label is not None:
            by_label.setdefault(label, []).append(node)
    for nodes in by_label.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in parent}
