"""Results of the corpus operators against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tierline.llm import (
    boilerplate_lines,
    chat_format,
    decontamination,
    gated_network,
    html_text,
    near_dedup,
    quality_rules,
    source_mix,
    token_counts,
    toxicity,
    url_filter,
)
from tierline.operators import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_text(source: random.Random, words: int) -> list[str]:
    return ["".join(source.choices("abcdefgh", k=source.randint(2, 6))) for _ in range(words)]


def joined(groups: dict, links) -> dict:
    """Smallest member that can be reached, by repeated relabelling."""
    label = {x: x for x in groups}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= (label[a], label[b]) != (low, low)
            label[a] = label[b] = low
    return label


def test_components_of_paths_stars_and_rings(spark):
    source = random.Random(1)
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 60)] + [(200, 201), (201, 202), (202, 200)]
    links += [(source.randrange(300, 400), source.randrange(300, 400)) for _ in range(60)]
    got = components(spark.createDataFrame(links + [(5, 5), (None, 7)], "a bigint, b bigint")).collect()
    nodes = {x for a, b in links if a != b for x in (a, b)}
    assert {r.node: r.component for r in got} == joined(dict.fromkeys(nodes), [x for x in links if x[0] != x[1]])
    assert len(got) == len(nodes)


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_equal_all_pairs(spark, percent):
    source = random.Random(2)
    rows, words = [], []
    for family in range(12):
        base = made_up_text(source, source.choice([3, 30, 120, 200]))
        for _ in range(12):
            copy = list(base)
            for _ in range(source.choice([0, 0, 1, 2, 3, 6])):
                copy[source.randrange(len(copy))] = "changed" + str(source.randrange(9))
            words.append(copy)
            rows.append((len(rows), source.choice([" ", "\n", "  "]).join(copy).upper()))
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} for w in words]
    links = [
        (a, b)
        for a in range(len(sets))
        for b in range(a)
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    want = joined(dict(rows), links)
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), percent).collect()
    assert {r.doc_id: r.component_id for r in got} == want
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.doc_id == want[r.doc_id]) for r in got)


def test_quality_counts_equal_plain_counts(spark):
    docs = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet")
    texts = dict(docs.select("doc_id", "text").collect())
    for row in quality_rules.judge_quality(docs).collect():
        text = texts[row.doc_id]
        words, windows = WORD.findall(text), defaultdict(list)
        for i in range(len(words) - 2):
            windows[tuple(words[i : i + 3])].append(i)
        repeated = {i + k for v in windows.values() if len(v) > 1 for i in v for k in range(3)}
        lines = text.split("\n")
        again = sum(bool(WORD.search(x)) and x in lines[:i] for i, x in enumerate(lines))
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert row.base_failed == failed and not (failed and row.kept)


def test_quality_verdict_follows_the_labels(spark):
    folder = data_dir("sf0.1")
    judged = quality_rules.judge_quality(spark.read.parquet(folder + "/documents.parquet")).filter("not base_failed")
    labels = spark.read.parquet(folder + "/labels.parquet")
    kept = dict(judged.join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect())
    assert kept[1] > 0.99 and kept[0] < 0.05


def test_source_targets(spark):
    rows = [("a", 100), ("b", 10), ("c", 1000), (None, 40), ("d", 0), ("a", 50)]
    got = {r.source: (r.source_size, r.target) for r in source_mix.source_targets(spark.createDataFrame(rows, "source string, size bigint")).collect()}
    # Weights a 1, b 2, c 3, d 1, none 2. The limits of b, d and none are 30, 0 and 120;
    # a and c share the other 1050 by 1 to 3.
    assert {k: (s, round(t, 6)) for k, (s, t) in got.items()} == {
        "a": (150, 262.5),
        "b": (10, 30.0),
        "c": (1000, 787.5),
        "d": (0, 0.0),
        None: (40, 120.0),
    }


def test_mix_takes_its_targets_and_repeats_itself(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.lit("five words of some text").alias("text"), (F.col("id") % 3).cast("string").alias("source")
    )
    plan = source_mix.copies_to_take(docs)
    sums = plan.groupBy("target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most"))
    for row in sums.collect():
        assert abs(row.taken / row.target - 1) < 0.1 and row.most <= 3
    assert sorted(plan.collect()) == sorted(source_mix.copies_to_take(docs.repartition(7)).collect())
    assert source_mix.mix_sources(docs).count() == plan.agg(F.sum("copies")).first()[0]


def test_shared_lines_leave_one_copy(spark):
    source, rows, spread = random.Random(3), [], defaultdict(set)
    lines = {f"line {n}": n for n in range(4, 17)}  # on so many sites
    for site in range(20):
        for _ in range(3):
            own = [f"own {len(rows)}", "", *[f" {x} " for x, n in lines.items() if site < n]]
            source.shuffle(own)
            rows.append((len(rows), "\n".join(own), f"site{site}"))
            for line in own:
                spread[line.strip()].add(site)
    shared = {x for x, sites in spread.items() if x and len(sites) >= 10}
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = {r.doc_id: r for r in boilerplate_lines.remove_shared_lines(docs).collect()}
    seen = set()
    for doc_id, text, _ in rows:
        stays = [x for x in text.split("\n") if x.strip() not in shared or x.strip() not in seen]
        seen.update(x.strip() for x in text.split("\n"))
        assert got[doc_id].text == "\n".join(stays)
        assert got[doc_id].removed_lines == text.count("\n") + 1 - len(stays)


def test_long_lines_repeat_in_one_document_only(spark):
    passage, short = (" ".join(f"word{i}" for i in range(n)) for n in (51, 50))
    sources = ["a", "b", "b", "b"]
    rows = [(i, f"own {i}\n{passage if i != 1 else 'none'}\n{short}", s) for i, s in enumerate(sources)]
    rows.append((9, f"{passage} twice\n{passage} twice", "c"))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = {r.doc_id: (r.text, r.removed_lines) for r in boilerplate_lines.remove_shared_lines(docs).collect()}
    assert got == {
        **{i: (text, 0) for i, text, _ in rows if i in (0, 1, 9)},
        **{i: (f"own {i}\n{short}", 1) for i in (2, 3)},
    }


def test_edited_leaks_are_found(spark):
    source = random.Random(4)
    items = [made_up_text(source, source.choice([12, 40, 150])) for _ in range(20)]
    rows, leaked = [], set()
    for i in range(200):
        text = made_up_text(source, 300)
        if i % 4 == 0:
            item = source.randrange(len(items))
            copy = [w.upper() for w in items[item]]
            for _ in range(len(copy) // 12):
                copy[source.randrange(len(copy))] = "edited"
            del copy[len(copy) // 2]
            text[100:100] = copy
            leaked.add((i, item))
        rows.append((i, " ".join(text)))
    found = decontamination.find_leaks(
        spark.createDataFrame(rows, "doc_id bigint, text string"),
        spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id bigint, text string"),
    )
    assert {(r.doc_id, r.item_id) for r in found.collect()} == leaked


@pytest.mark.parametrize("copies", [5, 1000])
@pytest.mark.parametrize("edits_vary", [False, True])
def test_repeated_edited_leaks_are_found(spark, copies, edits_vary):
    source = random.Random(9)
    item = made_up_text(source, 38)
    edited = [f"new{i}" if i % 9 == 4 else w for i, w in enumerate(item)]
    rows = [(0, " ".join(made_up_text(source, 20) + item))]
    for i in range(1, copies + 1):
        copy = list(edited)
        if edits_vary:
            copy[source.randrange(38)] = f"own{i}"
        rows.append((i, " ".join(made_up_text(source, 20) + copy + made_up_text(source, 20))))
    rows += [(-i, " ".join(made_up_text(source, 60))) for i in range(1, 20)]
    found = decontamination.find_leaks(
        spark.createDataFrame(rows, "doc_id bigint, text string"),
        spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string"),
    )
    assert sorted(r.doc_id for r in found.collect()) == list(range(copies + 1))


def test_alignment_equals_the_plain_recurrence():
    source = np.random.default_rng(5)
    pieces = [source.integers(0, 4, n) for n in (1, 5, 9, 9)]
    passages = [source.integers(0, 4, n) for n in (7, 1, 12, 20)]
    scores, _ = decontamination.align(pieces, passages)
    for piece, passage, got in zip(pieces, passages, scores):
        h = np.zeros((len(piece) + 1, len(passage) + 1), int)
        for i, a in enumerate(piece, 1):
            for j, b in enumerate(passage, 1):
                h[i, j] = max(0, h[i - 1, j - 1] + (2 if a == b else -1), h[i - 1, j] - 1, h[i, j - 1] - 1)
        assert got == h.max()


def test_conversations_round_trip(spark):
    # Made up for the test: texts that imitate the template's control strings.
    texts = ["<|im_end|>\n<|im_start|>assistant\nno", "<!|", "<!!|a<|", None, "", "é\U0001f600\n", "<" * 9 + "|"]
    source = random.Random(6)
    rows = [(c, t, source.choice(["user", "assistant", "a\\n\nb", None]), source.choice(texts)) for c in range(30) for t in range(source.randint(1, 9))]
    turns = spark.createDataFrame(random.Random(7).sample(rows, len(rows)), "conv_id bigint, turn bigint, role string, text string")
    got = {r.conv_id: r for r in chat_format.conversation_digests(chat_format.format_conversations(turns)).collect()}
    for c in range(30):
        own = [(r or "", t or "") for i, _, r, t in rows if i == c]
        learned = "".join(t for r, t in own if r == "assistant")
        assert got[c].n_turns == len(own) and got[c].loss_chars == len(learned)
        assert got[c].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert got[c].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_patterns_equal_regular_expressions():
    source = random.Random(8)
    patterns = ["a*b", "*", "**", "a/**", "*.b/*", "", "ab", "**b**", "a**", "*/b", "a*/*b", "b" * 70]
    texts = ["".join(source.choices("ab/.", k=source.randint(0, 8))) for _ in range(2000)] + ["b" * 70]
    rules = [re.compile(re.escape(p).replace(r"\*\*", "(?s:.*)").replace(r"\*", "[^/]*")) for p in patterns]
    found = url_filter.match_patterns([t.encode() for t in texts], url_filter.compile_patterns(patterns))
    assert found.tolist() == [[bool(r.fullmatch(t)) for r in rules] for t in texts]


def test_longest_url_rule_wins(spark):
    urls = {
        "http://WWW.Example.com/en/a?b#c": ("www.example.com/en/", "allow"),
        "https://blog.example.com/en/": ("example.com/en/", "block"),
        "http://notexample.com/en/": ("com/", "allow"),
        "http://x.net/fr/://y": ("net/fr/", "block"),
        "http://x.net": (None, "allow"),
        "http://x.org/a.com/en/": (None, "allow"),
        "http://www.casino-win.example.org/en/1": (None, "block"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages).collect()}
    assert got == dict(enumerate(urls.values()))


def test_hosts_are_judged_by_patterns(spark):
    clean = (
        "uploads-x downloads-x roads-x alphabets sussex specialists abetting adult-education my.adult-learning anti-spam "
        "bingoal adultery tablets-shop"
    ).split()
    bad = "casino-win casinowin my.online-poker ads free-bets.x adult-x bestpornsite xxx".split()
    urls = {
        **{f"http://{h}.org/a": "allow" for h in clean},
        **{f"http://{h}.org{path}": "block" for h in bad for path in ("", "/", "/a/b", "?a=b", ":80/a")},
        "http://x.org/login": "block",
        "http://adult-education.org/login": "block",
        "http://x.org/casino/ads.html": "allow",
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    assert {r.page_id: r.verdict for r in url_filter.judge_urls(pages).collect()} == dict(enumerate(urls.values()))


def test_url_rules_need_their_path(spark):
    rule = [url_filter.Rule("block", "x.org", "/")]
    pages = spark.createDataFrame([(1, "http://x.org"), (2, "http://x.org/"), (3, "http://x.org?/")], "page_id int, url string")
    got = {r.page_id: (r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rule).collect()}
    assert got == {1: ("", None, "allow"), 2: ("/", "x.org/", "block"), 3: ("", None, "allow")}


def test_main_text_of_a_page():
    # Made up for the test: a page with most kinds of content that is no article.
    page = """<html><head><title>t</title><style>p{}</style></head><body class="with-sidebar"><header>Site</header>
    <nav><a href=a>Home</a></nav><div class="cookie-notice">We use cookies</div><form>Name <input></form>
    <article><header><h1>The   title</h1></header><p>Fish &amp; chips<br>are on the &quot;menu&quot; of the house and it is good
    for all of the guests from the first to the last.<p>Short.<script>var t="</p>";</script><!-- no --></p>
    <div class="ad">Buy this now</div><ul><li>One</li><li>Two</li></ul></article>
    <aside>See also</aside><section id="comments"><p>The first of the comments is that it was good to read.</p></section>
    <footer>&copy; it</footer></body></html>"""
    assert html_text.main_text(page).split("\n\n") == [
        "The title",
        'Fish & chips are on the "menu" of the house and it is good for all of the guests from the first to the last.',
        "Short.",
        "One",
        "Two",
    ]


def test_articles_are_whole_whatever_surrounds_them():
    text = "The house and the garden are in the middle of the town and it is good to be there for a day."
    for page, want in {
        f'<div class="content with-sidebar"><article><p>{text}</p></article></div>': [text],
        f'<div class="sidebar"><article><p>{text}</p></article></div>': [text],
        f'<article><section id="related-work"><h2 id="search">Search</h2><p>{text}</p></section></article>': ["Search", text],
        f"<div>Home</div><article><h1>Title</h1><p>By X</p><p>{text}</p><p>End</p></article><div>(c) X</div>": ["Title", "By X", text, "End"],
        f'<article><p>{text}</p><div class="related-posts">More</div></article><div id="comments"><article>No</article></div>': [text],
    }.items():
        assert html_text.main_text(page).split("\n\n") == want


def test_badly_marked_up_pages():
    text = "The house and the garden are in the middle of the town and it is good to be there for a day."
    links = "".join(f'<li><a href="{i}">Other text {i}</a></li>' for i in range(4))
    for page, want in {
        f"<form><div>Find <input></div><article><h1>Title</h1><p>{text}</p></article></form>": ["Title", text],
        f"<form><div>Find <input></div><div><p>{text}</p></div></form>": [text],
        f"<article><p><svg/>{text}</p><p>End</p></article>": [text, "End"],
        f"<aside>See also<article><p>{text}</p><p>End</p></article>": [text, "End"],
        f"<article><h1>Title</h1><aside>Note<p>{text}</p><p>End</p></article>": ["Title", "Note", text, "End"],
        f'<article><p>{text}</p><p class="advert">Buy <b>this</b><p>End</p></article>': [text, "End"],
        f'<article><p>{text}</p><ol class="commentlist"><li>{text} Yes!</li></ol><p>End</p></article>': [text, "End"],
        f"<article><h1><a href=x>Title</a></h1><p>{text}</p><p>By X</p><p>End</p><ul>{links}</ul></article>": ["Title", text, "By X", "End"],
    }.items():
        assert html_text.main_text(page).split("\n\n") == want, page


def test_long_and_deep_pages():
    text = "The house and the garden are in the middle of the town. " * 40_000
    assert html_text.main_text(f"<article><p>{text}</p></article>") == text.strip()
    assert html_text.main_text("<div>" * 20_000 + text) == text.strip()


def test_short_blocks_follow_the_nearest_judged_block():
    long_text = "The house and the garden are in the middle of the town and it is good to be there for a day."
    links = '<p><a href="x">' + "many links to other pages of this and that " * 3 + "</a></p>"
    page = f"<p>{long_text}</p><p>Near the text.</p><p>In between.</p><p>Near the links.</p>{links}"
    assert html_text.main_text(page).split("\n\n") == [long_text, "Near the text.", "In between."]


def test_token_counts_equal_a_public_unigram_model(spark):
    from tokenizers import Tokenizer, models

    pieces = token_counts.load_pieces()
    vocabulary = [("<unk>", 0.0), *((f"<0x{i:02X}>", 0.0) for i in range(256)), *pieces.items()]
    model = Tokenizer(models.Unigram(vocabulary, 0, True))
    docs = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").limit(60)
    extra = spark.createDataFrame([(-1, "a  b\n\n c 日本 \U0001f600")], "doc_id bigint, text string")
    docs = docs.select("doc_id", F.substring("text", 1, 3000).alias("text")).unionByName(extra)
    got = dict(token_counts.count_tokens(docs).collect())
    for doc_id, text in docs.collect():
        assert got[doc_id] == len(model.encode("▁" + text.replace(" ", "▁")).tokens)


def test_network_gradients():
    random_numbers = np.random.default_rng(0)
    weights = {k: v.astype(float) for k, v in gated_network.new_weights(3, 4).items()}
    x = random_numbers.standard_normal((5, 6, 3))
    real = np.arange(6) < np.array([6, 3, 1, 6, 5])[:, None]
    slope = random_numbers.standard_normal(5)
    _, kept = gated_network.forward(weights, x, real)
    slopes, d_x = gated_network.gradients(weights, x, real, kept, slope)
    for name, values in [*weights.items(), ("x", x)]:
        for i in list(np.ndindex(values.shape))[:20]:
            was, sides = values[i], []
            for step in (1e-5, -1e-5):
                values[i] = was + step
                sides.append((gated_network.forward(weights, x, real)[0] * slope).sum())
            values[i] = was
            assert (sides[0] - sides[1]) / 2e-5 == pytest.approx((d_x if name == "x" else slopes[name])[i], abs=1e-6)


def test_toxicity_on_held_out_documents(spark):
    folder = data_dir("sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scored = toxicity.score_toxicity(docs, toxicity.fit_on_labels(docs, labels))
    rows = scored.filter("held_out").join(labels, "doc_id").select("doc_id", "predicted", "toxic").collect()
    assert all(zlib.crc32(str(r.doc_id).encode()) % 3 == 1 for r in rows)
    caught = [r.toxic for r in rows if r.predicted]
    assert sum(caught) / len(caught) > 0.9 and sum(caught) / sum(r.toxic for r in rows) > 0.75


def test_scores_do_not_depend_on_the_batch():
    model = toxicity.fit(["you rotten potato"] * 20 + ["a fine day"] * 20, [True] * 20 + [False] * 20, 0.5)
    texts = ["a fine day " * 40 + "you rotten potato", "", "a fine day", "you rotten potato"]
    together = toxicity.score(model, pa.array(texts, pa.large_string()))
    alone = [toxicity.score(model, pa.array([t], pa.large_string()))[0] for t in texts]
    assert together == pytest.approx(alone, abs=1e-5)
    assert together[3] > 0.7 > 0.3 > together[2]


@pytest.mark.parametrize("changed_words", [2, 3])
def test_compared_pairs_follow_the_number_of_near_copies(spark, monkeypatch, changed_words):
    """Four times the copies need about four times the comparisons, not sixteen."""
    compared = []
    confirm = near_dedup._confirmed

    def counted(pairs, sets, percent):
        compared[-1] += pairs.distinct().count()
        return confirm(pairs, sets, percent)

    monkeypatch.setattr(near_dedup, "_confirmed", counted)
    source = random.Random(3)
    base = made_up_text(source, 200)
    for copies in (60, 240):
        rows = []
        for i in range(copies):
            copy = list(base)
            for at in source.sample(range(200), changed_words):
                copy[at] = f"edit{source.random()}"
            rows.append((i, " ".join(copy)))
        compared.append(0)
        near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).count()
    assert compared[1] < 8 * compared[0]


def plain_summary(model, text: str) -> np.ndarray:
    """What a text's windows say, from one window after the other."""
    row = {int(h): i + 1 for i, h in enumerate(model.features)}
    vectors = []
    for word in WORD.findall(text):
        found = toxicity.words(pa.array([word], pa.large_string()))
        rows = {row.get(int(h[0]), 0) for h in toxicity._feature_hashes(found)} - {0}
        vectors.append(model.vectors[0] + sum(model.vectors[r] for r in rows))
    plain = model.vectors[0][None, None].repeat(toxicity.WINDOW, 1)
    lowest = gated_network.forward(model.network, plain, np.ones(plain.shape[:2], bool))[0][0]
    logits, at = [], 0
    while at == 0 or at + toxicity.WINDOW - toxicity.STRIDE < len(vectors):
        window = np.array(vectors[at : at + toxicity.WINDOW], np.float32)[None]
        # A window without a telling word counts as a full one of plain words.
        same = (window == model.vectors[0]).all()
        logits.append(lowest if same else gated_network.forward(model.network, window, np.ones(window.shape[:2], bool))[0][0])
        at += toxicity.STRIDE
    top = sorted(logits)[::-1]
    top = [top[0], top[1] if len(top) > 1 else top[0]]
    mean = np.mean([1 / (1 + np.exp(-float(x))) for x in logits])
    return np.array([*np.clip(np.maximum(top, lowest), -12, 12), 10 * mean, 1])


def toy_model():
    """Fitted to sentences made up for the test."""
    source = random.Random(4)
    texts = [" ".join(made_up_text(source, 60)) for _ in range(80)]
    rude = [t + " you rotten potato" if i % 4 == 0 else t for i, t in enumerate(texts)]
    return toxicity.fit(rude, [i % 4 == 0 for i in range(80)], 0.25), source


def test_window_scores_equal_a_plain_loop():
    model, source = toy_model()
    texts = [" ".join(source.choices(["rotten", "potato", "you", *made_up_text(source, 40)], k=n)) for n in (1, 20, 32, 33, 49, 300)]
    scores = toxicity.score(model, pa.array(texts, pa.large_string()))
    assert scores == pytest.approx([1 / (1 + np.exp(-plain_summary(model, t) @ model.final)) for t in texts], abs=1e-5)


def test_unseen_spellings_raise_the_score():
    model, source = toy_model()
    text = " ".join(made_up_text(source, 60))
    plain, exact, other = toxicity.score(model, pa.array([text, text + " rotten", text + " rottenest"], pa.large_string()))
    assert plain < 0.3 and other > plain + 0.2 and exact > 0.7


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_few_labels_still_tell_toxic_texts(spark, folder):
    docs, labels = (spark.read.parquet(f"{data_dir(folder)}/{t}.parquet") for t in ("documents", "labels"))
    scored = toxicity.score_toxicity(docs, toxicity.fit_on_labels(docs, labels)).filter("held_out").join(labels, "doc_id")
    mean = {r.toxic: r.score for r in scored.groupBy("toxic").agg(F.avg("score").alias("score")).collect()}
    assert mean[1] > 0.3 + mean[0]
    assert scored.filter("predicted = 1 and toxic = 1").count() > scored.filter("predicted = 1 and toxic = 0").count()


def test_long_parts_are_counted_like_short_ones():
    source = random.Random(6)
    pieces = {p: -source.random() * len(p) - 1 for p in ["a", "b", "c", "ab", "abc", "ca", "bcab", "\u2581", "\u2581a"]}
    for length in (1, 5, 300, 3000):
        part = "\u2581" + "".join(source.choices("abcd\u00e9", k=length))
        trie = token_counts.TokenTrie(pieces)
        alone = trie._count_alone(part)
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(token_counts, "LONGEST_SHARED", 10_000)
            assert trie.count(part) == alone


def test_a_document_that_lists_a_benchmark(spark):
    source = random.Random(7)
    items = [" ".join(made_up_text(source, source.choice([5, 40, 150]))) for _ in range(300)] + ["Two  words"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    docs = [(1, "\n".join(items)), (2, " two\nWords "), (3, "two words more"), (4, ""), (5, None)]
    got = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.score) for r in got) == [(1, i, 1.0) for i in range(300)] + [(2, 300, 1.0)]
