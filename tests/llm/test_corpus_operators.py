"""Corpus operators against brute force on small, odd rows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from trapcast.llm import bpe, chat, decontaminate, html_text, jobs, language, quality, scoring, sharding, simhash, token_counts

LINE = "the cat sat on the mat and the dog lay by the door while rain fell on the old town"
TEXTS = [
    None, "", "   \n\t", "word", "two words", LINE, LINE, LINE + " today", LINE.upper(), "\n".join([LINE] * 5),
    "a b c " * 40, "#### $$$ %%% &&& " * 20, "naïve café　日本語 \x1c\x85 it's we'll 'tis\n\n\n  end  ", "x" * 30_000,
    " ".join(f"w{i}" for i in range(5_000)), "the cat  sat\non the mat and the\tdog lay by the door then left",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "h", 7) for i, t in enumerate(TEXTS)] + [(None, LINE, None, None, None), (5, LINE, "en", "h", 7)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, k int")


@pytest.fixture(scope="module")
def ranks():
    return bpe.default_ranks()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_ledger_measures_and_policies(docs):
    ledger = quality.with_ledger(docs, to="k")
    assert ledger.columns == ["doc_id", "text", "lang", "source", "k"]
    for r in ledger.collect():
        w = words(r.text)
        runs = Counter(zip(w, w[1:], w[2:]))
        again = {j for i, x in enumerate(zip(w, w[1:], w[2:])) if runs[x] > 1 for j in range(i, i + 3)}
        lines = [x for x in (r.text or "").split("\n") if words(x)]
        assert (r.k.n_words, r.k.word_chars, r.k.n_dup_lines, r.k.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(again))
        assert (r.k.failed & quality.mask("base") != 0) == (len(w) < 50 or 2 * len(again) > len(w))
    kept = ledger.where(quality.passes("2", "k.failed")).select("doc_id").collect()
    assert {r.doc_id for r in kept} == {14}
    ablation = {r.rule: r for r in quality.ablation(ledger, "2", "k.failed").collect()}
    bits = [r.k.failed for r in ledger.collect()]
    assert ablation["too_few_words"].n_only == sum(b == 1 for b in bits)
    assert ablation["symbols"].n_failed == sum(b & 4 > 0 for b in bits)


def test_shards_move_only_to_the_new_one(spark, docs):
    keys = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit(None).cast("string").alias("text"))
    for shards in (1, 5, 40):
        rows = sharding.assign_shards(keys, shards, numbered=10).toPandas()
        assert ((rows["shard"] == rows["grown_shard"]) | (rows["grown_shard"] == shards)).all()
        assert abs((rows["grown_shard"] == shards).mean() - 1 / (shards + 1)) < 0.05
        assert all(sorted(own) == list(range(len(own))) for _, own in rows.groupby("shard")["slot"])
    rows = sharding.assign_shards(docs, 3).collect()
    assert len(rows) == len(TEXTS) + 2
    assert Counter((r.size, r.text_crc32) for r in rows) == Counter(
        (len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for t in [*TEXTS, LINE, LINE])
    assert sharding.assign_shards(docs.limit(0), 3).count() == 0


def test_ids_are_those_of_the_whole_text(docs, ranks):
    whole = bpe.encoding_of(ranks)
    rows = bpe.decode(bpe.encode(docs, ranks, shards=3), ranks).collect()
    assert Counter((r.doc_id, tuple(r.ids), bytes(r.decoded)) for r in rows) == Counter(
        (d.doc_id, tuple(whole.encode_ordinary(d.text or "")), (d.text or "").encode()) for d in docs.collect())
    assert bpe.encode(docs.limit(0), ranks).count() == 0


def test_fingerprints_and_groups(spark, docs):
    found = simhash.near_duplicates(docs).collect()
    prints = defaultdict(set)
    for d in docs.collect():
        w = lowered(d.text)
        w = words(w)
        hashes = [xxhash.xxh64_intdigest(" ".join(w[i:i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
        prints[d.doc_id].add(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    assert all((r.fp & (1 << 64) - 1) in prints[r.doc_id] for r in found)
    groups = {r.doc_id: r.component_id for r in found}
    assert groups[0] == groups[1] == groups[2] == 0 and groups[5] == groups[6] == groups[8] == groups[None] == 5
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("paired", [2, 64])
@pytest.mark.parametrize("distance", [1, 2])
def test_links_reach_all_that_are_near(spark, paired, distance):
    seeds = [xxhash.xxh64_intdigest(str(i)) for i in range(40)]
    prints = {s ^ sum(1 << b for b in bits) for s in seeds for bits in ((), (3,), (3, 9), (3, 9, 20, 41), (3, 9, 20, 41, 60), (63, 1, 2))}
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    frame = spark.createDataFrame([(p,) for p in signed], "fp bigint")
    roots = {r.node: r.root for r in simhash.connected(simhash.links(frame, distance, paired)).collect()}
    root = {p: p for p in signed}

    def top(p):
        while root[p] != p:
            p = root[p]
        return p

    for i, a in enumerate(signed):
        for b in signed[i + 1:]:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= distance:
                x, y = sorted((top(a), top(b)))
                root[y] = x
    assert {p: roots.get(p, p) for p in signed} == {p: top(p) for p in signed}


def test_thresholds_keep_the_pigeonhole_sum():
    assert simhash.allocate([[0, 5, 9, 99], [0, 1, 2, 99], [0, 50, 60, 99]], 0) == [0, 1, -1]


@pytest.mark.parametrize("block_words", [10, 10_000])
def test_benchmark_windows(spark, docs, block_words):
    items = [("b", LINE), ("a", "sat on the mat and the dog lay by the door yes"), ("c", "Word"), ("d", None), ("e", ""), (None, "we ll")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = docs.select("text", decontaminate.occurrences(docs, benchmark, block_words=block_words).alias("x"))
    found = found.select("text", "x", decontaminate.covered(F.col("x")).alias("n")).collect()
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(t))
    for r in found:
        w, hit, own = split(r.text), set(), set()
        for item, text in items:
            p = split(text)
            n = min(10, len(p))
            for i in range(len(p) - n + 1 if p else 0):
                for j in range(len(w) - n + 1):
                    if w[j:j + n] == p[i:i + n]:
                        hit |= set(range(j, j + n))
                        own.add(item or "")
        assert (r.x.n_words, r.n, r.x["items"]) == (len(w), len(hit), sorted(own))


def test_languages(spark):
    texts = {"en": "the and of to in that with for this", "de": "der die und das nicht ist ein zu mit",
             "fr": "le la les et des une que dans pour"}
    rows = [(i, f"{t} {i}", lang, "host") for lang, t in texts.items() for i in range(5)]
    rows += [(99, texts["de"] * 3, "en", "host"), (100, None, "en", None), (101, "", None, None), (102, "der und das", "xx", "new")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")
    found = language.identify(docs, *language.fit_pairs(docs.where("doc_id < 50")), to="x").collect()
    assert all(r.x.language == r.lang and r.x.certain for r in found if r.doc_id < 50)
    other = {r.doc_id: r.x for r in found}
    assert other[99].language == other[102].language == "de"
    assert not other[100].certain and not other[101].certain and other[100].language is None


def test_markup_and_address_tell_the_language(spark, tmp_path):
    spark.createDataFrame([("aaaa bbbb", "en"), ("cccc dddd", "de")], "text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = [(i, f"https://user@H{i}.Example.de:80/x", "<html><p>cccc") for i in range(30)]
    rows += [(i, f"http://h{i}.example.com./", "<html class=a lang='en-GB'><p>aaaa") for i in range(30, 60)]
    rows += [(60, "//new.example.de?a=//b.com", "<html><p>zzzz"), (61, "http://10.0.0.1/", '<HTML xml:lang="DE"><p>zzzz'), (62, None, None)]
    spark.createDataFrame(rows, "page_id int, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {r.page_id: r for r in jobs.page_languages(spark, str(tmp_path)).collect()}
    assert len(found) == 63
    assert found[0][1:5] == (None, "h0.example.de", "de", "de") and found[30][1:5] == ("en", "h30.example.com.", "com", "en")
    assert found[60][1:5] == (None, "new.example.de", "de", "de") and found[61][1:5] == ("de", "10.0.0.1", None, "de")
    assert found[62][1:5] == (None, None, None, None) and not found[62].kept


def test_scores_are_those_of_the_counts(docs):
    found = scoring.score_texts(docs, F.col("doc_id") != 7, shard_tokens=700).collect()
    split = lambda t: [*(t or "").encode().lower().split(), None]
    learned = [split(d.text) for d in docs.collect() if d.doc_id not in (7, None)]
    once, pairs = Counter(w for t in learned for w in t), Counter(p for t in learned for p in zip(["start", *t], t))
    n, distinct = sum(once.values()), len(once)
    unknown = max(sum(c == 1 for c in once.values()), 1) / (n + 1)
    assert len(found) == len(TEXTS) + 2
    by_id = {d.doc_id: split(d.text) for d in docs.collect()}
    for r in found:
        w = by_id[r.doc_id]
        lean = lambda x: scoring.LEAN * ((1 - unknown) * once[x] / n if once[x] else unknown)
        score = sum(math.log10((pairs[v, x] + lean(x)) / ((len(learned) if v == "start" else once[v]) + scoring.LEAN))
                    for v, x in zip(["start", *w], w))
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(w), sum(once[x] > 0 for x in w), n)
        assert r.base_score == pytest.approx(sum(math.log10((once[x] + 1) / (n + distinct + 1)) for x in w))
        assert r.score == pytest.approx(score, abs=0.001 * len(w) + 0.01)
    assert scoring.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_a_pair_is_dealt_once_for_each_block():
    texts = [scoring._hashes("so it goes " * 50)] * 400
    rows = list(scoring.deal_pairs(list(range(400)), [True] * 300 + [False] * 100, texts, {int(texts[0][1]): 20_000}, 3))
    assert sum(r["n"][0] for r in rows) == 5
    assert sum(r["sent"][0] for r in rows) == len(rows) - 1
    times = [scoring._unpacked(r["data"][0], r["n"][0], ("<u8", 8), ("<u8", 5), ("<u4", 4))[2].tolist() for r in rows if r["n"][0]]
    assert sorted(sum(times, [])) == [300, 300, 300 * 49, 300 * 50, 300 * 50]


def test_conversations_read_back(spark, ranks):
    marks = "</s>[INST] ok [/INST] <\\/s> [\\INST] [\\\\/INST]"
    rows = [(1, 0, "user", marks, 0), (1, 1, "assistant", marks, 0), (1, 1, "assistant", None, 0), (2, None, None, "é\n", 0),
            (2, 3, "assistant", "a", 0), (2, 3, "assistant", "a", 0), (None, 1, "user", "", 0)]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, ids int")
    formatted = chat.format_turns(turns, ranks)
    found = {r.conversation: r for r in chat.read_back(formatted, ranks).collect()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert found[1].turns_sha256 == sha(f"user\n{marks}\nassistant\n\nassistant\n{marks}\n")
    assert (found[1].loss_sha256, found[1].loss_chars) == (sha(marks), len(marks))
    assert (found[2].turns_sha256, found[2].loss_sha256) == (sha("\né\n\nassistant\na\nassistant\na\n"), sha("aa"))
    assert found[None].n_turns == 1
    assert not any(m in chat.escape(marks) for m in chat.MARKS) and chat.unescape(chat.escape(marks)) == marks


def test_main_text(spark):
    page = ("<html><head><title>T</title><script>var a='</p>';</script></head><body class='has-sidebar'><nav><a href=/>Home</a></nav>"
            "<div class='cookie-notice'>We use cookies and a lot of words to say so</div><article><h1>Head &amp; line</h1>"
            "<p>One <b>bold\n  word</b><p>Two&nbsp;words<form>Subscribe</form></article><section id=comments><p>First!</p></section>"
            "<footer>All rights</footer>")
    assert html_text.main_text(page) == "Head & line\nOne bold word\nTwo words"
    plain = "<body><div><div><p>First long part of a text</p></div><div><p>Second long part of it</p></div></div><div class=ad>Buy</div>"
    rows = spark.createDataFrame([(page,), (plain,), (None,), ("",), ("<",), ("no tags",)], "html string")
    assert [r[0] for r in rows.select(html_text.extracted("html")).collect()][1:] == [
        "First long part of a text\nSecond long part of it", "", "", "<", "no tags"]


BODY = "<h1>Head</h1><p>First long part of a text, with <a href=/>a link</a></p><p>Second long part of the same text</p>"
BODY_TEXT = "Head\nFirst long part of a text, with a link\nSecond long part of the same text"


@pytest.mark.parametrize("start, end", [
    ("<form id=aspnetForm><button>Go</button>", "<select><option>One</select></form>"), ("<div class='site no-sidebar'>", "</div>"),
    ("<div class=widget>", "</div>"), ("<div class='has-sidebar'><div>", "</div></div>"), ("<article>", "</article>"), ("<main><div>", "</div></main>"), ("", "")])
def test_what_wraps_the_page_stays(start, end):
    page = f"<body>{start}<ul class=main-nav><li><a href=/>Home</a></ul>{BODY}<div class=site-footer>All rights</div>{end}"
    assert html_text.main_text(page) == BODY_TEXT


@pytest.mark.parametrize("tag", ["article", "div", "section class=widget"])
@pytest.mark.parametrize("start, end", [("", ""), ("<li>", "</li>")])
def test_all_entries_of_a_page_are_its_text(tag, start, end):
    entries = [[f"Entry {i} says that something has happened", f"and {i} more words about it"] for i in range(4)]
    page = "".join(f"{start}<{tag}><p>{a}</p><p>{b}</p></{tag.split()[0]}>{end}" for a, b in entries)
    nav = "<nav><a href=/>Home</a></nav>"
    assert html_text.main_text(f"<body>{nav}<div>{page}</div><footer>All rights</footer>") == "\n".join(sum(entries, []))


def test_a_footer_longer_than_the_article_goes():
    assert html_text.main_text("<body><h1>Head</h1><p>Short</p><footer>All rights in <b>all</b> of this are reserved</footer>") == "Head\nShort"


def test_some_text_stays_whatever_its_parts_are_called():
    page = "<body><form><p>Some text of a page</p></form><div class=promo><p>as long as that</p></div><div id=menu><p>and a third</p></div>"
    assert html_text.main_text(page) == "Some text of a page"


def test_short_parts_of_an_article_stay():
    page = f"<body><article><header><h1>Title</h1></header><div><div>{BODY}</div></div><p>The end</p></article><div><a href=/>More</a></div>"
    assert html_text.main_text(page) == f"Title\n{BODY_TEXT}\nThe end"


def test_counts_follow_edits(spark, docs, ranks):
    whole = bpe.encoding_of(ranks)
    edits = F.expr("array(named_struct('at', 3, 'removed', 2, 'inserted', \"'ll  \"), "
                   "named_struct('at', 2000, 'removed', 900, 'inserted', '\n\n'), named_struct('at', 0, 'removed', 0, 'inserted', null))")
    counted = token_counts.count_tokens(docs.withColumn("edits", F.when(F.col("doc_id") != 4, edits)), ranks)
    found = token_counts.apply_edits(counted, ranks).withColumns(
        {"before": token_counts.n_tokens("tree"), "after": token_counts.n_tokens("edited.tree")}).collect()
    for r in found:
        text = r.text or ""
        for at, removed, inserted in ((3, 2, "'ll  "), (2000, 900, "\n\n")) if r.edits else ():
            text = text[:at] + inserted + text[at + removed:]
        assert r.edited.text == text
        assert (r.before, r.after) == (len(whole.encode_ordinary(r.text or "")), len(whole.encode_ordinary(text)))
    assert next(r.edited.n_encoded for r in found if r.doc_id == 14) < 5_000


@pytest.mark.parametrize("start, end", [("<article>", "</article>"), ("<div>", "</div>"), ("<form id=page>", "</form>")])
@pytest.mark.parametrize("other", ["<section id=comments>{}</section>", "<div class=comment-list>{}</div>", "<footer>{}</footer>", "<div class=sidebar>{}</div>"])
@pytest.mark.parametrize("tag", ["p", "article class=comment"])
def test_comments_longer_than_the_article_go(start, end, other, tag):
    said = "".join(f"<{tag}>Reader {i} says a good deal about this text and some other things</{tag.split()[0]}>" for i in range(12))
    assert html_text.main_text(f"<body>{start}{BODY}{end}{other.format(said)}") == BODY_TEXT


def test_broken_markup_takes_seconds():
    page = "<p>start" + "<b>" * 100_000 + "text" + "</i><div>x</div>" * 20_000 + "<a " * 100_000
    assert html_text.main_text(page).startswith("start")


def test_texts_of_any_length(spark, ranks):
    long = " " * 2_000_000 + "x"
    docs = spark.createDataFrame([(1, long)], "doc_id int, text string")
    row = bpe.decode(bpe.encode(docs, ranks), ranks).first()
    assert bytes(row.decoded) == long.encode()
    assert token_counts.count_tokens(docs, ranks).select(token_counts.n_tokens("tree")).first()[0] == len(row.ids)
    turns = docs.select(F.lit(1).alias("conv_id"), F.lit(1).alias("turn"), F.lit("assistant").alias("role"), "text")
    assert chat.read_back(chat.format_turns(turns, ranks), ranks).first().loss_chars == len(long)


def test_language_follows_the_amount_of_evidence(spark):
    texts = {"en": "the and of to in that with for this", "de": "der die und das nicht ist ein zu mit"}
    rows = [(10 * k + i, f"{t} {i}", lang, "h") for k, (lang, t) in enumerate(texts.items()) for i in range(5)]
    asked = [(90, "in", "de", None), (91, "in", "en", None), (92, "Wszyscy ludzie rodzą się wolni", "en", None), (93, "der die und das nicht", "en", "h")]
    docs = spark.createDataFrame(rows + asked, "doc_id int, text string, lang string, source string")
    languages, pairs, least = language.fit_pairs(docs.where("doc_id < 50"))
    found = {r.doc_id: r.found for r in language.identify(docs, languages, pairs, least).collect()}
    assert (found[90].language, found[91].language, found[93].language) == ("de", "en", "de")
    assert not found[92].certain and all(found[i].certain for i, *_ in rows)
    # The same by Bayes' rule in plain Python.
    logs = {i: [float(pairs[np.concatenate(list(language.byte_pairs(t)))].mean(axis=0)[k]) * min(50, len(t.encode()) - 1) * math.log(10)
                for k in range(2)] for i, t, *_ in rows + asked}
    share = lambda x: [math.exp(v - max(x)) / sum(math.exp(w - max(x)) for w in x) for v in x]
    by_host = defaultdict(lambda: [0.0, 0.0])
    for i, _, _, host in rows + asked:
        by_host[host] = [a + b for a, b in zip(by_host[host], share(logs[i]))]
    every = [sum(h[k] for h in by_host.values()) for k in range(2)]
    overall = [(n + 1) / (sum(every) + 2) for n in every]
    for i, _, told, host in rows + asked:
        own = by_host[host]
        prior = [(own[k] + language.LEAN * overall[k]) / (sum(own) + language.LEAN) for k in range(2)]
        p = share([logs[i][k] + math.log(prior[k]) + math.log(0.9 if languages[k] == told else 0.1) for k in range(2)])
        assert found[i].probability == pytest.approx(max(p), rel=1e-4)
