"""Corpus operators against brute force on small tables that the tests build."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from mirrorfolio.llm import decontamination, mixing, near_duplicates, neighbours, page_text, pii, secrets, sharding, toxicity, url_filter

DOCS = "doc_id long, text string, source string, extra string"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu Über straße 42 été".split()


def corpus(seed: int = 1, n: int = 120) -> list[tuple]:
    """Made-up texts with near and exact copies, nulls, blanks, repeated rows and a very long text."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = [f"{rng.choice(WORDS)}{rng.randrange(40)}" for _ in range(rng.randrange(3, 60))]
        if i % 4 == 1:
            words = rows[i - 1][1].split()
            for _ in range(i % 3):
                words[rng.randrange(len(words))] = "changed"
        rows.append((i, " ".join(words), f"s{i % 3}" if i % 7 else None, "x"))
    rows[5:8] = [(5, None, "s0", "x"), (6, "", "s1", None), (7, " \n ", None, "x")]
    rows.append((n, "long " * 30_000 + "end", "s0", "x"))
    base = [f"{rng.choice(WORDS)}{k}" for k in range(80)]
    rows += [(n + 1 + k, " ".join(base[: 5 * k] + ["other"] * (k % 4 > 0) + base[5 * k + 1 :]), "s2", None) for k in range(14)]
    return rows + [rows[0], (None, "alpha beta gamma", "s1", "x")]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = words_of(text)
    return frozenset(tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()


@pytest.mark.parametrize("block_shingles", [2_000_000, 150])
def test_near_duplicates_equal_all_pairs(spark, block_shingles):
    rows = corpus()
    sets = [shingles(r[1]) for r in rows]
    links, label = Counter(), list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            alike = len(a & b) >= 0.8 * len(a | b) if a and b else not a and not b and (rows[i][1] or "") == (rows[j][1] or "")
            if alike:
                links.update((i, j))
                label = [min(label[i], label[j]) if x in (label[i], label[j]) else x for x in label]
    least = defaultdict(list)
    for i, x in enumerate(label):
        if rows[i][0] is not None:
            least[x].append(rows[i][0])
    want = [(str(r[0]), min(least[label[i]], default=None), links[i]) for i, r in enumerate(rows)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, DOCS), block_shingles=block_shingles).collect()
    assert sorted(((str(r.doc_id), r.class_id, r.n_links) for r in got), key=str) == sorted(want, key=str)
    assert max(links.values()) > 5


def test_one_document_of_each_class_stays(spark):
    docs = spark.createDataFrame(corpus(), DOCS)
    kept = near_duplicates.keep_one_of_each(docs)
    classes = {r.class_id for r in near_duplicates.near_duplicates(docs).collect()} - {None}
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(classes)


def test_texts_that_share_an_id_or_have_none_are_told_apart(spark):
    unique, base = " ".join(f"u{i}" for i in range(40)), [f"w{i}" for i in range(100)]
    near = [" ".join(base[:k] + ["other"] + base[k + 1 :]) for k in (0, 99)]
    rows = [(1, unique), (1, near[0]), (2, " ".join(base)), (None, near[1]), (None, near[1]), (None, "z " + unique[:9])]
    docs = spark.createDataFrame([(*r, None, None) for r in rows], DOCS)
    links = {(r.doc_id, r.class_id, r.n_links) for r in near_duplicates.near_duplicates(docs).collect()}
    assert links == {(1, 1, 0), (1, 1, 3), (2, 1, 3), (None, 1, 3), (None, None, 0)}
    assert sorted(r.text for r in near_duplicates.keep_one_of_each(docs).collect()) == sorted([unique, near[0], rows[-1][1]])
    assert near_duplicates.keep_one_of_each(docs.where("false")).count() == 0


def test_banding_reaches_its_recall():
    bands, rows = near_duplicates.banding(0.8, 0.9999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.9999 and bands * rows <= near_duplicates.MOST_HASHES


def overlap_by_hand(rows, items, size=10):
    windows = defaultdict(set)
    for item, text in items:
        words = words_of(text)
        n = min(size, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows[tuple(words[i : i + n])].add(item)
    out = []
    for row in rows:
        words, hit, found = words_of(row[1]), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if tuple(words[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(words[i : i + n])]
        ids = sorted(str(f) for f in found if f is not None)
        out.append((str(row[0]), len(words), len(hit), len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("block_words", [2_000_000, 40])
def test_benchmark_overlap_equals_brute_force(spark, block_words):
    rows = corpus()
    items = [(1, " ".join(rows[0][1].split()[:14])), (2, rows[20][1]), (10, "alpha beta gamma"), (3, None), (4, "!!"), (None, rows[30][1]), (2, rows[44][1])]
    docs, benchmark = spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.contamination(docs, benchmark, block_words=block_words).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_hit, r.n_items, r.items_sha256) for r in got) == overlap_by_hand(rows, items)
    clean = decontamination.drop_contaminated(docs, benchmark, block_words=block_words)
    assert clean.columns == docs.columns and clean.count() == sum(not r.contaminated for r in got) > 0


def test_longest_match_is_located():
    items = decontamination.ItemWindows([("a", b"one two three four five six"), ("b", b"zero three four five six seven")], window=3)
    ((words, hits, found, longest, at),) = items.matches([b"x x two three four five six seven y"])
    assert (words, list(hits), found, longest, at) == (9, [2, 3, 4, 5, 6, 7], {"a", "b"}, 5, 2)


def test_source_mix_meets_budgets(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows, DOCS)
    got = mixing.source_mix(docs).collect()
    assert sorted(map(str, got)) == sorted(map(str, mixing.source_mix(docs.repartition(5)).collect()))
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        sizes[r[2]] += len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or ""))
    by_id = {r[0]: r[2] for r in rows}
    for r in got:
        taken[by_id[r.doc_id]] += r.taken
        target[by_id[r.doc_id]] = r.target
        assert r.taken <= 3 * r.size and r.source_size == sizes[by_id[r.doc_id]]
    left, share, weight = float(sum(sizes.values())), {}, dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), (1, 2, 3, 1)))
    while True:  # repeated sharing, as the budgets are defined
        free = [s for s in sizes if s not in share]
        rate = left / sum(weight[s] for s in free)
        full = [s for s in free if rate * weight[s] > 3 * sizes[s]]
        if not full:
            share |= {s: rate * weight[s] for s in free}
            break
        share |= {s: 3.0 * sizes[s] for s in full}
        left -= sum(share[s] for s in full)
    for source in sizes:
        assert target[source] == pytest.approx(share[source]) and abs(taken[source] - target[source]) <= 2
    assert mixing.mix_sources(docs).columns == docs.columns


def test_shards_are_exact_and_uniform(spark):
    docs = spark.createDataFrame(corpus(), DOCS).withColumnRenamed("extra", "slot")
    got = sharding.shuffle_into_shards(docs, shards=7).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert len(got) == docs.count() and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    rng = np.random.default_rng(0)
    draws = [sharding.hypergeometric(rng, 30, 70, 20) for _ in range(4000)]
    assert abs(np.mean(draws) - 6) < 0.15 and abs(np.var(draws) - 20 * 0.3 * 0.7 * 80 / 99) < 0.3
    matrix = sharding.communication_matrix(np.array([5, 0, 9]), np.array([7, 3, 4]), 1)
    assert matrix.sum(axis=0).tolist() == [7, 3, 4] and matrix.sum(axis=1).tolist() == [5, 0, 9]


def test_gradients_of_the_networks():
    rng = np.random.default_rng(0)
    real = np.arange(6) < np.array([6, 4, 1, 3])[:, None]
    x = rng.normal(size=(4, 6, 3)) * real[..., None]
    for network, target in ((toxicity.GatedNetwork(3, 2), np.array([1.0, 0, 1, 0])), (page_text.BlockLabeller(3, 2), (rng.random((4, 6)) < 0.5) * real * 1.0)):
        network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}

        def loss():
            out = network.forward(x, real)
            each = np.logaddexp(0, out) - target * out
            return each.mean() if each.ndim == 1 else (each * real).sum() / real.sum()

        for name, gradient in network.gradients(x, real, target).items():
            weights = network.weights[name].reshape(-1)
            for i in range(0, weights.size, 5):
                kept = weights[i]
                weights[i] = kept + 1e-5
                above = loss()
                weights[i] = kept - 1e-5
                slope, weights[i] = (above - loss()) / 2e-5, kept
                assert slope == pytest.approx(gradient.reshape(-1)[i], abs=1e-6)


def test_toxicity_on_held_out_texts(spark):
    """Made-up insults hidden in made-up prose, also in long texts."""
    rng = random.Random(3)
    rows = []
    for i in range(700):
        words = [rng.choice(WORDS) + rng.choice("abcdef") for _ in range(rng.choice((5, 60, 400)))]
        toxic = i % 3 == 0
        for _ in range(3 if toxic else 0):
            words[rng.randrange(len(words))] = rng.choice(("grubl", "snorkwit", "blathead")) + rng.choice(("", "en", "s"))
        rows.append((i, " ".join(words), int(toxic)))
    docs, labels = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string"), spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    model = toxicity.train_on(docs, labels)
    judged = [r for r in toxicity.score_documents(docs, model).collect() if r.held_out]
    assert len(judged) > 80 and np.mean([r.predicted == rows[r.doc_id][2] for r in judged]) > 0.95
    odd = spark.createDataFrame(corpus(), DOCS)
    assert all(0 <= r.score <= 1 for r in toxicity.score_documents(odd, model).collect())
    assert toxicity.drop_toxic(odd, model).columns == odd.columns


def test_certain_personal_data_and_secrets_follow_their_patterns():
    """Random strings, made up of pieces that the patterns care about."""
    rng = random.Random(1)
    pieces = ["a", "B", "9", "1", ".", "@", "+", "-", " ", "(", ")", "4", "0", "password", "=", '"', "AKIA", "f", "0123456789abcdef", "é", "_", "25"]
    mail, long_hex = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), re.compile(r"[0-9a-f]+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(3000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(40)))
        certain, loose = pii.spans(text)
        assert sorted(s for s in certain if s[2] == "email") == [(*m.span(), "email") for m in mail.finditer(text)]
        assert sorted(s for s in certain if s[2] == "ip") == [(*m.span(), "ip") for m in ip.finditer(text) if max(map(int, m[0].split("."))) <= 255]
        assert all(s[1] <= c[0] or s[0] >= c[1] for s in loose for c in certain)
        assert [s for s in secrets.base_spans(text) if s[2] == "hex"] == [(*m.span(), "hex") for m in long_hex.finditer(text) if len(m[0]) >= 16]


def test_weak_labels_add_phone_numbers_but_not_versions(spark):
    """Invented contact lines and version notes."""
    rng = random.Random(2)
    number = lambda: f"{rng.randrange(200, 999)}-{rng.randrange(200, 999)}-{rng.randrange(1000, 9999)}"
    texts = [f"please call {number()} today or +1 212 {rng.randrange(100, 999)} {rng.randrange(1000, 9999)}" for _ in range(40)] + [f"version {rng.randrange(10, 99)}.{rng.randrange(10, 99)}" for _ in range(40)]
    docs = spark.createDataFrame([*enumerate(texts), (80, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in pii.find_personal_data(docs, pii.learn(docs)).collect()}
    assert all(got[i].n_phone == 1 and got[i].n_added == 1 for i in range(40))
    assert all(got[i].spans == "" for i in range(40, 81))


def test_credentials_are_linked_only_with_their_other_parts(spark):
    """Invented credentials."""
    key = "Zx8Qw3Rt6Yu1Io9Pa4Sd7F"
    texts = [f"user: deploy then {key} at https://db.example.org/x", f"the word {key} alone", "https://db.example.org/x and user: deploy", f"user: deploy {' ' * 500} {key}", None]
    got = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.n_linked for r in got] == [3, 0, 0, 0, 0]
    assert {s.split(":")[0] for s in got[0].spans.split(",")} == {"identifier", "secret", "endpoint"}


def test_ordinary_passwords_are_linked_in_their_block():
    """Invented credentials."""
    found = lambda text: {(kind, text[start:end]) for start, end, kind in secrets.linked_spans(text, secrets.base_spans(text))}
    assert found("user=admin password=hunter2 host=db.example.com") == {("identifier", "user=admin"), ("secret", "password=hunter2"), ("endpoint", "host=db.example.com")}
    url = "postgres://deploy:hunter2@db/prod"
    assert found(url) == {("identifier", "deploy"), ("secret", "hunter2"), ("endpoint", url)}
    assert found("account: deploy with zx8qw3rt6yu1io9pa4sd7f") == {("identifier", "account: deploy"), ("secret", "zx8qw3rt6yu1io9pa4sd7f")}
    between = "\n".join(f"option_{i} = {i}" for i in range(40))
    assert found(f"[db]\nDB_USER=admin\n{between}\n\n# the rest\nDB_PASS='p@ss w0rd'\n") == {("identifier", "USER=admin"), ("secret", "PASS='p@ss w0rd'")}
    assert not found(f"[db]\nuser=admin\n{between}\n[mail]\n{between}\npassword=hunter2")
    prose = "Nothing is to be seen here. " * 20
    assert not found(f"user: admin\n\n{prose}\n\npassword: hunter2")
    assert not found("password=hunter2") and not found("username=john_smith_1970_the_2nd_of_3b")


def test_nearest_neighbours_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(1500, 16)).astype(np.float32)
    points[100:700] = points[100]  # many copies of one vector
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [1.0] * 3), (None, [1.0] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for r in neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.score, r.vec_id))
    hits = 0
    for q in range(0, 1500, 50):
        far = np.sqrt(((points.astype(np.float64) - points[q]) ** 2).sum(axis=1))
        true = sorted((d, i) for i, d in enumerate(far) if i != q)[:10]
        assert len(found[q]) == 10 and found[q] == sorted(found[q])
        hits += len({i for _, i in true} & {i for _, i in found[q]})
    assert set(found) == set(range(0, 1500, 50)) and hits >= 0.9 * 300


def test_page_text_keeps_the_article(spark):
    page = (
        '<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href="/">Home</a></li><li><a href="/x">About</a></li></ul></nav>'
        '<div class="cookie-notice">We use cookies</div><article><h1>Bees &amp; trees</h1><p>The  first\n paragraph is about b<b>ee</b>s.<p>The second one<br>goes on &lt;here&gt;.</p>'
        '</article><aside class="sidebar"><p>Related things</p></aside><section class="comments"><p>Nice text, thanks for it</p></section><footer>&copy; Someone</footer></body></html>'
    )
    labeller = page_text.trained_labeller()
    got = page_text.extract_text(spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p")], "page_id long, url string, html string"), labeller).orderBy("page_id").collect()
    assert got[0].text == "Bees & trees The first paragraph is about bees. The second one goes on <here>." and got[0].n_chars == len(got[0].text)
    assert [r.text for r in got[1:3]] == ["", ""]
    rng = np.random.default_rng(99)
    right = [((labeller.forward(v[None], np.ones((1, len(v)), bool))[0] > 0) == (y > 0)).mean() for v, y in (page_text.example_page(rng) for _ in range(50))]
    assert np.mean(right) > 0.97


def test_url_rules_and_classifier(spark):
    hosts = ["casino-win", "cheap-pills", "spam-farm", "garden", "library", "weather", "museum"]  # invented
    urls = [(i, f"https://www.{hosts[i % 7]}.example.org/en/{i}") for i in range(210)] + [(900, "HTTP://A.Example.NET/en/1?x"), (901, "http://b.example.net"), (902, None), (903, "nothing"), (904, "x://net/")]
    pages = spark.createDataFrame(urls, "page_id long, url string").withColumnRenamed("none", "host")
    rules = [("block", "net", "/"), ("allow", "example.net", "/en/")]
    got = {r.page_id: r for r in url_filter.filter_urls(pages, rules, url_filter.UrlClassifier.fit(url_filter.labelled_by_host_words(pages))).collect()}
    assert tuple(got[900])[1:] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert (got[901].path, got[901].rule) == ("", None) and (got[904].rule, got[904].verdict) == ("net/", "block")
    assert (got[902].host, got[903].host) == ("", "")
    assert all((got[i].verdict == "block") == (i % 7 < 3) for i in range(210))


def test_suffix_rates_count_all_labelled_addresses(spark):
    """Invented addresses, of which the trees see a small part."""
    rows = [(f"http://h{i}.example.{'rare' if i % 50 == 0 else 'com'}/", int(i % 50 == 0 or i % 3 == 0)) for i in range(1000)]
    usual = sum(label for _, label in rows) / 1000
    classifier = url_filter.UrlClassifier.fit(spark.createDataFrame(rows + rows[:90], "url string, label int"), most=60, rounds=1)
    want = {}
    for suffix in ("rare", "com"):
        labels = [label for url, label in rows if url.endswith(f".{suffix}/")]
        want[suffix] = pytest.approx((sum(labels) + 5 * usual) / (len(labels) + 5))
    assert {r.suffix: r.suffix_rate for r in classifier.suffixes.collect()} == want


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], DOCS)
    items, labels = spark.createDataFrame([], "item_id long, text string"), spark.createDataFrame([(1, 1)], "doc_id long, toxic int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    results = [
        near_duplicates.near_duplicates(docs), decontamination.contamination(docs, items), mixing.source_mix(docs), sharding.shuffle_into_shards(docs),
        toxicity.score_documents(docs, toxicity.train_on(docs, labels)), pii.find_personal_data(docs, pii.learn(docs)), secrets.find_secrets(docs),
        neighbours.nearest_neighbours(vectors, vectors), url_filter.filter_urls(pages, [("block", "net", "/")], url_filter.UrlClassifier.fit(url_filter.labelled_by_host_words(pages))),
    ]
    assert [df.count() for df in results] == [0] * 9
