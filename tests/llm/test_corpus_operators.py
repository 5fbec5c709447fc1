"""Corpus operators against brute force and odd rows. All texts are made up for the tests."""

import itertools
import random
import re
import textwrap
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tunestar.llm import (decontamination, language_mix, licenses, line_spread, near_duplicates, page_text, quality,
                          shards, source_mix, vector_duplicates)
from tunestar.llm.components import components

# Further columns have the names that operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, size long, component string, score string, copies string"
ODD = [None, "", " \n ", "word", "a b", "a b", "été 中文 \U0001F600", "..."]


def _prose(seed: int, words: int, alphabet: str = "abcdefgh") -> str:
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choices(alphabet, k=rnd.randint(2, 6))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    base = [_prose(i, 200) for i in range(20)]
    edited = []
    for i, text in enumerate(base * 3):
        words = text.split()
        for k in range(i // 12):
            words[(k * 31 + i) % 200] = "changed"
        edited.append(" ".join(words))
    return [*ODD, *edited, _prose(99, 60_000)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, ("en", "fr", None)[i % 3], (None, "a", "a", "b")[i % 4], 1, "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _classes(ids, links):
    label = {i: i for i in ids}
    while True:
        before = dict(label)
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
        if before == label:
            return label


def test_near_duplicates_equal_brute_force(documents, texts):
    sets = {}
    for i, text in enumerate(texts):
        w = _words(text)
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = _classes(sets, links)
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicates(documents).collect()}
    assert {i: r["component_id"] for i, r in got.items()} == want
    assert {i: r["n_shingles"] for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r["kept"] == (r["component_id"] == i) for i, r in got.items())
    assert len(set(want.values())) < len(want) - 10


def test_tiles_bring_all_components_of_a_bucket_together(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_ROWS", 16)
    buckets = spark.createDataFrame([(1, i, 1, b"", 60) for i in range(60)] + [(2, i, 1, b"", 3) for i in (1, 50, 51)]
                                    + [(3, 1, 1, b"", 2), (3, 2, 1, b"", 2)],
                                    "bucket long, id long, size long, sketch binary, members long")
    labels = spark.createDataFrame([(i, 0) for i in range(45)], "id long, component long")
    rows = near_duplicates._all_tiles(near_duplicates._labelled(buckets, labels)).collect()
    tiles = {}
    for r in rows:
        tiles.setdefault((r["bucket"], r["tile"]), []).append((r["id"], r["part"]))
    met = Counter((key[0], *sorted((a, b))) for key, ids in tiles.items()
                  for (a, part_a), (b, part_b) in itertools.combinations(ids, 2) if part_a != part_b)
    apart = lambda ids: {pair for pair in itertools.combinations(ids, 2) if pair[1] >= 45}
    assert {(1, *p) for p in apart(range(60))} | {(2, *p) for p in apart((1, 50, 51))} <= met.keys()
    assert set(met.values()) == {1}
    assert all(bucket != 3 for bucket, _ in tiles)
    # Joined rows are copied once for every slice of the 15 others, not for their own.
    assert sum(r["bucket"] == 1 and r["id"] < 45 for r in rows) == 45 * 2


def test_documents_sharing_many_bands_are_offered_in_the_first_only():
    words = np.random.default_rng(2).integers(0, 2**63, 200, dtype=np.uint64)
    batch = []
    for i, s in enumerate((words[:190], words[10:])):
        m = near_duplicates.min_samples(s)
        bands = near_duplicates.band_keys(m)
        sketch = (near_duplicates.odd_sketch(near_duplicates.mixed(m + near_duplicates._POSITIONS), near_duplicates.SKETCH_BITS)
                  + near_duplicates.odd_sketch(s, near_duplicates.SET_BITS) + bands.astype(np.uint32).tobytes())
        batch.append(pd.DataFrame({"bucket": bands, "tile": 0, "part": i, "id": i, "component": i, "size": len(s), "sketch": [sketch] * len(bands)}))
    rows = pd.concat(batch, ignore_index=True)
    shared = [b for b in batch[0]["bucket"] if b in set(batch[1]["bucket"])]
    once, always = (near_duplicates.nearest_outside(rows, 4, flag) for flag in (True, False))
    assert len(shared) > 3 and list(once["bucket"]) == shared[:1] and set(always["bucket"]) == set(shared)


def test_similar_sets_pass_the_sketch_bound():
    rnd = np.random.default_rng(4)
    for size in (10, 150, 4000):
        both = rnd.integers(0, 2**63, size + size // 7, dtype=np.uint64)
        bits = [np.frombuffer(near_duplicates.odd_sketch(s, near_duplicates.SET_BITS), np.uint8)
                for s in (both[:size], both[size // 7:])]
        flipped = np.bitwise_count(bits[0] ^ bits[1]).sum(keepdims=True)
        assert near_duplicates.may_be_similar(np.array([size]), np.array([size]), flipped).all()


def test_components_join_long_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)]
    got = {r["id"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_leaks_are_found_when_edited_and_clean_texts_are_not(spark, documents):
    items = [_prose(1000 + i, 30, "ijklmnop") for i in range(12)]
    rows = []
    for i, item in enumerate(items):
        words = item.split()
        for k in range(i % 4):
            words[k * 8 + 3] = "changed"
        rows.append((1000 + i, _prose(i, 200) + "\n" + " ".join(words) + "\n" + _prose(50 + i, 100)))
    planted = documents.select("doc_id", "text").unionByName(spark.createDataFrame(rows, "doc_id long, text string"))
    benchmark = spark.createDataFrame([*enumerate(items), (0, items[0]), (50, None), (None, items[1]), (51, "a b")],
                                      "item_id long, text string")
    got = decontamination.find_leaks(planted, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == {(1000 + i, i) for i in range(12)}
    assert all(r["first_word"] == 200 and r["last_word"] == 229 for r in got)
    assert all(r["score"] == 1 for r in got if r["item_id"] % 4 == 0)
    kept = decontamination.without_leaks(planted, benchmark)
    assert kept.count() == documents.count() and decontamination.find_leaks(planted, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("copies", [1, 5, 1000])
def test_leaks_are_found_however_many_documents_share_them(spark, copies):
    edited, quoted = (_prose(2000 + i, 40, "ijklmnop") for i in range(2))
    words = edited.split()
    words[4::5] = ["changed"] * 8
    held = [" ".join(words), " ".join(quoted.split()[:18])]
    rows = [(2 * i + k, f"{_prose(i, 20)} {part} {_prose(i + 1, 20)}") for i in range(copies) for k, part in enumerate(held)]
    benchmark = spark.createDataFrame([(0, edited), (1, quoted)], "item_id long, text string")
    got = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == {(i, i % 2) for i in range(2 * copies)} and len(got) == 2 * copies


def test_mixed_languages_are_told_apart(spark, documents):
    alphabets = {"aa": "abcdefg", "bb": "mnopqrs", "cc": "tuvwxyz"}
    training = spark.createDataFrame([(_prose(i, 300, a), lang) for lang, a in alphabets.items() for i in range(5)]
                                     + [(None, "aa"), ("text", None)], "text string, lang string")
    both = spark.createDataFrame([(1, _prose(70, 300, "abcdefg") + " " + _prose(71, 100, "tuvwxyz")), (2, "m"), (3, "12 !"),
                                  (4, None)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in language_mix.language_mixtures(both, training).collect()}
    assert set(got[1]["mixture"]) == {"aa", "cc"} and got[1]["lang_pred"] == "aa" and 0.7 < got[1]["score"] < 0.8
    assert got[2]["lang_pred"] in alphabets
    assert all(got[i]["lang_pred"] == "und" and got[i]["score"] == 0 for i in (3, 4))
    untaught = language_mix.language_mixtures(documents, training.limit(0))
    assert {r["lang_pred"] for r in untaught.collect()} == {"und"}


def test_shards_hold_near_equal_bytes(spark, empty):
    rows = [(i, _prose(i, 20 + i % 90) if i % 3 else "copied text", "en", f"site{i % 7}", 0, "", "", "") for i in range(3000)]
    got = shards.shard_documents(spark.createDataFrame([*rows, (9000, None, None, None, 0, "", "", "")], SCHEMA), 9).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == 3001 and list(sizes.index) == list(range(9)) and sizes.max() < 1.03 * sizes.min()
    assert all(sorted(own["slot"]) == list(range(len(own))) for _, own in got.groupby("shard"))
    assert got.loc[got["doc_id"] == 9000, ["size", "text_crc32"]].values.tolist() == [[16, 0]]
    assert shards.shard_documents(empty).count() == 0


def test_copies_stay_in_one_shard_unless_they_outgrow_it(spark):
    # Ten texts of 60 copies each take a third of a shard; one text takes more than two shards.
    rows = [(i, _prose(i, 100), "en", f"https://site{i % 3}") for i in range(3000)]
    rows += [(10_000 + i, _prose(20_000 + i % 10, 100), "en", f"https://site{i % 3}") for i in range(600)]
    rows += [(20_000 + i, _prose(30_000, 100), "en", None) for i in range(1200)]
    got = shards.shard_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), 16).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == len(rows) and len(sizes) == 16 and sizes.max() < 1.03 * sizes.min()
    spread = got.groupby("text_crc32")["shard"].nunique()
    assert (spread > 1).sum() == 1 and spread.max() <= 6


def test_shards_tell_sources_apart_by_their_whole_name(spark):
    rows = [(i, _prose(i, 50), "en", f"https://www.example.org/{'abcd'[i % 4]}") for i in range(800)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = shards.shard_documents(table, target_bytes=12_000).join(table, "doc_id").toPandas()
    assert got.groupby("shard")["size"].sum().max() < 1.1 * 12_000
    # The tree cuts along the sources first, so hardly any shard holds more than one or two.
    assert got.groupby("shard")["source"].nunique().mean() < 2


def test_mix_meets_targets(spark, documents):
    rows = [(i, "w " * (i % 50 + 1), "en", ("a", "b", "c", None)[min(i % 10, 3)], 0, "", "", "") for i in range(4000)]
    got = source_mix.mix_sources(spark.createDataFrame(rows, SCHEMA)).toPandas()
    by = got.assign(taken=got["size"] * got["copies"]).groupby("source", dropna=False).agg(
        {"size": "sum", "target": "first", "taken": "sum"})
    # a, b and c hold a tenth each: b and c would pass three times their size and stop there.
    assert np.isclose(by["target"].sum(), by["size"].sum())
    assert by.loc["b", "target"] == 3 * by.loc["b", "size"] and by.loc["c", "target"] == 3 * by.loc["c", "size"]
    assert ((by["taken"] - by["target"]).abs() <= 0.01 * by["target"]).all() and got["copies"].max() <= 3
    mixed = source_mix.mixed_documents(documents)
    assert mixed.columns == documents.columns
    copies = {r["doc_id"]: r["copies"] for r in source_mix.mix_sources(documents).collect() if r["copies"]}
    assert {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == copies


PAGE = """<html><head><title>t</title><style>p{}</style></head><body><div class="cookie-notice"><p>This site uses
cookies to give you the best experience that it can give.</p></div><header><h1>Site</h1></header><nav><a href="/">Home</a>
</nav><div class="wrap"><div class="post"><h1>Title</h1><p>First &amp; foremost a paragraph, long enough to be read.
<p>Short.</p><form>Your <b>name</b></form><p>Last   paragraph with <a href='x>y'>a link</a> and more words around it.</p>
<div id="comments"><p>What a great article, thank you so much for writing all of it!</p></div></div></div>
<footer>&copy; site</footer><script>var a = "<p>no</p>";</script></body></html>"""


ARTICLE = [" ".join(f"word{i}{k}" for i in range(25)) + "." for k in range(3)]


@pytest.mark.parametrize("page", [
    "<div class='content with-sidebar'>{0}</div>", "<div id='page' class='has-header'><article>{0}</article></div>",
    "<article class='post comments-open'>{0}</article>", "<article class='post tag-search category-social'>{0}</article>",
    "<div class='sidebar-right'><h1></h1>{0}</div>", "<article><svg class='i'/>{0}</article>",
    "<article title=it's>{0}</article>", "<div>{0}</div>"])
def test_layout_names_and_loose_markup_lose_no_article(page):
    around = ("<nav><a href=x>Menu</a></nav>{0}<div class='comment-list'><article class=comment><p>" + "I disagree. " * 9
              + "</p></article></div><div id=cookie-banner>We use cookies on this site.</div><footer>2019</footer>")
    body = "".join(f"<p title=it's>{text}</p>" for text in ARTICLE)
    assert page_text.main_text(around.replace("{0}", page.replace("{0}", body))) == "\n".join(ARTICLE)


def test_short_paragraphs_and_formulas_are_kept():
    assert page_text.main_text("<p>It rains.</p><p>We stay in.</p><p>Tea is ready.</p>") == "It rains.\nWe stay in.\nTea is ready."
    text = page_text.main_text("<article><p>Here <math><mi>x</mi><mo>=</mo><mn>1</mn></math> holds<svg a='/'/> for all.</p></article>")
    assert text == "Here x=1 holds for all."


def test_page_text_is_the_article(spark):
    want = ("Title\nFirst & foremost a paragraph, long enough to be read.\nShort.\n"
            "Last paragraph with a link and more words around it.")
    pages = spark.createDataFrame([(1, "u", PAGE, "x"), (2, None, None, "x"), (3, "u", "", "x"), (4, "u", "<nav>a</nav><p", "x"),
                                   (5, "u", "<article>" + "<p>plain text here" * 3000, "x")],
                                  "page_id long, url string, html string, text string")
    got = {r["page_id"]: r for r in page_text.extract_pages(pages).collect()}
    assert got[1]["text"] == want and got[1]["n_chars"] == len(want)
    assert [got[i]["text"] for i in (2, 3, 4)] == ["", "", ""]
    assert got[5]["text"] == "\n".join(["plain text here"] * 3000)


def test_minimum_cut_is_the_cheapest_labelling():
    rnd = random.Random(2)
    for _ in range(60):
        n = rnd.randint(1, 7)
        scores = [rnd.uniform(-3, 3) for _ in range(n)]
        edges = [(i, j, rnd.uniform(0, 2)) for i, j in itertools.combinations(range(n), 2) if rnd.random() < 0.5]
        cost = lambda kept: (sum(max(s, 0) if not k else max(-s, 0) for s, k in zip(scores, kept))
                             + sum(c for i, j, c in edges if kept[i] != kept[j]))
        best = min(map(cost, itertools.product((False, True), repeat=n)))
        assert abs(cost(page_text.minimum_cut(scores, edges)) - best) < 1e-6


def test_vector_links_equal_brute_force(spark):
    rnd = np.random.default_rng(8)
    base = rnd.normal(size=(1500, 24))
    near = base[:700] + rnd.normal(size=(700, 24)) * rnd.uniform(0.05, 0.35, (700, 1))
    group = base[0] + rnd.normal(size=(1300, 24)) * 0.02
    vectors = [v.tolist() for v in np.concatenate([base, near, group])] + [base[1].tolist()] * 5
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] * 24, base[2][:20].tolist()]
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>").repartition(4)
    got = vector_duplicates.vector_duplicates(table.withColumn("links", F.lit("x"))).toPandas().sort_values("vec_id")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = np.triu(unit @ unit.T >= 0.95, 1)
    want = linked.sum(axis=0) + linked.sum(axis=1)
    assert (got["n_links"].to_numpy()[:len(vectors)] == want).mean() > 0.999
    assert (got["n_links"].to_numpy()[:len(vectors)] <= want).all() and not got["n_links"].to_numpy()[len(vectors):].any()
    classes = _classes(range(len(vectors)), zip(*(x.tolist() for x in np.nonzero(linked))))
    assert (got["component_id"].to_numpy()[:len(vectors)] == np.array(list(classes.values()))).mean() > 0.999
    assert vector_duplicates.vector_duplicates(table.limit(0)).count() == 0


def test_lines_of_many_sites_are_removed(spark):
    rows = [(i, f"Menu  \nown line {i}\n\nrare\nMenu" if i < 12 else "rare\nMenu", "en", f"site{i % 12}" if i < 12 else None,
             0, "", "", "") for i in range(13)]
    rows += [(20, None, "en", "site1", 0, "", "", ""), (21, "", "en", "site1", 0, "", "", "")]
    table = spark.createDataFrame(rows, SCHEMA)
    got = {r["doc_id"]: r for r in line_spread.remove_shared_lines(table, least_sites=12).collect()}
    assert got[3]["text"] == "own line 3\n" and got[3]["lines_removed"] == 3
    assert got[12]["text"] == "" and got[20]["text"] is None and got[21]["text"] == ""
    none = line_spread.remove_shared_lines(table, least_sites=13).collect()
    assert not any(r["lines_removed"] for r in none)


def test_shared_lines_equal_a_count_by_hand(spark):
    rnd = random.Random(3)
    ends = ["", "\r", "  ", "\t"]
    rows = [(rnd.choice([None, 1, i]), "\n".join(rnd.choice(ends) + f"line {int(rnd.paretovariate(0.4)) % 400}" + rnd.choice(ends)
                                                for _ in range(rnd.randint(0, 30))), rnd.choice([None, *"abcdefghijkl"])) for i in range(300)]
    sites = {}
    for _, text, site in rows:
        for line in text.split("\n"):
            sites.setdefault(line.strip(), set()).add(site)
    shared = {line for line, own in sites.items() if line and len(own - {None}) >= 5}
    want = [(i, "\n".join(x for x in t.split("\n") if x.strip() not in shared), sum(x.strip() in shared for x in t.split("\n")))
            for i, t, _ in rows]
    got = line_spread.remove_shared_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"), least_sites=5)
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want)) and 5 < len(shared) < len(sites) - 5


def test_quality_is_learned_from_text(spark, documents, empty):
    rows = [(i, _prose(i, 80) if i % 4 else " | ".join(["SPAM!!"] * (i % 30 + 5))) for i in range(1200)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = table.select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality")).where("doc_id % 3 <> 1")
    got = quality.quality_scores(table, labels).where("doc_id % 3 = 1").toPandas()
    assert ((got["score"] >= 0.5) == (got["doc_id"] % 4 != 0)).mean() > 0.98
    assert quality.good_documents(documents, labels).columns == documents.columns
    unlabelled = quality.quality_scores(documents, labels.limit(0)).toPandas()
    assert len(unlabelled) == documents.count() and unlabelled["score"].between(0, 1).all()
    assert quality.quality_scores(empty, labels).count() == 0


def test_license_notices_are_found(spark, documents):
    rows = [(1, "Some text.\nReleased under the MIT License. More text."), (2, "licensed under the APACHE license version 2.0"),
            (3, "He got a license to drive."), (4, None), (5, "Licensed under CC BY-NC 4.0.\nLicensed under CC BY-NC 4.0.")]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license"], r["notices"]) for r in got) == [(1, "MIT", 1), (2, "Apache-2.0", 1), (5, "CC-BY-NC-4.0", 2)]
    assert licenses.scan_licenses(documents).count() == 0


def test_items_with_a_common_opening_open_few_windows(spark):
    opening = "which of the following is true about "
    items = [opening + _prose(10_000 + i, 14) for i in range(2000)]
    block = decontamination._block(list(range(2000)), [decontamination.word_hashes(t) for t in items])
    text = f"{_prose(1, 80)} {opening} nothing at all. {items[7]} {_prose(2, 80)}"
    windows = decontamination._windows(block, decontamination.word_hashes(text))
    assert 7 in {item for item, _, _ in windows} and len(windows) < 20
    rows = [(1, text), (2, f"so {opening}"), (3, "He said cats never bark at noon today."), (4, "cats never really bark at noon")]
    asked = [*enumerate(items), (9001, "cats never bark at noon"), (9002, "at noon")]
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                                       spark.createDataFrame(asked, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 7), (3, 9001)}


def test_sibling_licenses_are_told_apart(spark):
    work = "This work is licensed under a Creative Commons Attribution"
    cases = {
        f"{work}-NonCommercial 4.0 International License.": "CC-BY-NC-4.0", f"{work} 4.0 International License.": "CC-BY-4.0",
        f"{work}-NonCommercial-NoDerivatives 4.0 International License.": "CC-BY-NC-ND-4.0",
        f"{work}-ShareAlike 4.0 International License.": "CC-BY-SA-4.0", f"{work} 3.0 International License.": "CC-BY-3.0",
        "This project is licensed under the terms of the GPL license.": "GPL",
        "This project is licensed under the terms of the BSD license.": "BSD",
        "This project is licensed under the terms of the ISC license.": "ISC",
        "This project is licensed under the terms of the MIT license.": "MIT",
        "This project is licensed under the terms of the WTFPL license.": None,
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "This work is licensed under the\nGNU General Public License, version 3.": "GPL-3.0",
        "This library is licensed under the GNU General Public License.": "GPL",
        "This library is licensed under the GNU Lesser General Public License.": "LGPL",
        "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0", "Licensed under CC BY 9.0.": None}
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == {(i, name) for i, name in enumerate(cases.values()) if name}


def test_sentence_scores_equal_plain_dice(spark):
    rnd = random.Random(8)
    texts = []
    for template in rnd.sample(licenses.TEMPLATES, 80):
        words = re.sub(r"[.;:]", " ", template.text).split()
        for _ in range(rnd.randint(0, 3)):
            words[rnd.randrange(len(words))] = rnd.choice(["the", "free", "license"])
        texts.append(" ".join(words))
    pairs = lambda text: set(licenses.template_bigrams(text))
    want = {}
    for i, text in enumerate(texts):
        scored = [2 * len(pairs(text) & pairs(t.text)) / (len(pairs(text)) + len(pairs(t.text)))
                  for t in licenses.TEMPLATES if pairs(t.phrase) <= pairs(text)]
        if scored and max(scored) >= licenses.LEAST_DICE:
            want[i] = max(scored)
    nothing = licenses.Template("none", "no such text", "no such text")
    got = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), texts=(nothing,))
    assert len(want) > 20
    rows = got.collect()
    # A part of a sentence can be closer to a template than the whole.
    assert all(max(r.dice for r in rows if r.doc_id == i) >= dice - 1e-9 for i, dice in want.items())


def test_whole_license_texts_and_wrapped_notices_are_found(spark):
    texts = [(t.license, t.text) for t in licenses.TEXTS]
    permission = next(t.text for t in licenses.TEMPLATES if t.text.startswith("Permission"))
    opening = next(t.text for t in licenses.TEMPLATES if t.text.startswith("Redistribution"))
    texts += [("MIT", permission), ("BSD", opening)]
    # Every text stands in made-up prose: wrapped at 60 characters, and on one line.
    forms = (lambda t: textwrap.fill(t, 60), lambda t: " ".join(t.split()))
    rows = [(2 * i + k, f"{_prose(i, 300)}\n{form(text)}\n{_prose(i + 1, 50)}")
            for i, (_, text) in enumerate(texts) for k, form in enumerate(forms)]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).toPandas()
    whole = got[got["dice"] > 0.95]
    assert {(2 * i + k, name) for i, (name, _) in enumerate(texts) for k in (0, 1)} <= set(zip(whole["doc_id"], whole["license"]))
    mit = next(i for i, (name, _) in enumerate(texts) if name == "MIT")
    assert got.loc[got["doc_id"] == 2 * mit, ["license", "notices"]].values.tolist() == [["MIT", 1]]


@pytest.mark.parametrize("run", [
    near_duplicates.near_duplicates, line_spread.remove_shared_lines, licenses.scan_licenses, source_mix.mixed_documents,
    lambda d: language_mix.language_mixtures(d, d), shards.shard_documents, source_mix.mix_sources,
    lambda d: quality.quality_scores(d, d.select("doc_id", F.lit(None).cast("int").alias("quality"))),
    lambda d: decontamination.find_leaks(d, d.select(F.col("doc_id").alias("item_id"), "text"))])
def test_empty_and_null_tables(spark, empty, run):
    assert run(empty).count() == 0
    run(spark.createDataFrame([(None,) * 8, (1, "a b c", None, None, None, None, None, None)] * 2, SCHEMA)).collect()
