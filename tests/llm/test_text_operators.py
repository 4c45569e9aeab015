"""The text operators against plain versions on small made-up rows, odd ones included."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ferrite.llm import bpe, exact_dedup, html_text, mixing, quality_model, quality_rules, simhash, token_counts, warc
from ferrite.session import work_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, measured string, `possibly.repeated` int"
BASE = "the quick brown fox jumps over a lazy dog while seven wise owls watch from an old oak near the quiet river bank at dusk"
TEXTS = [
    BASE, BASE, BASE + " again", BASE.upper(), None, "", " \t\n ", "one", "one two", "a b c",
    "word " * 5000, "x" * 200_000, "spam eggs ham\n" * 40, "don't WON'T ''s 12ab***<|endoftext|> x<|startoftext|>",
    "  two  spaces\n\n and\ttabs \x1c\x1f  　 é É ΟΔΟΣ 데이터 👩‍👩‍👧 ½ ١٢", "#tag $5 50% a&b <p>|</p>",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, t, "en", [None, "a", "b", "ä"][n % 4], None, "d", "m", 1) for n, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def texts():
    return {n: t or "" for n, t in enumerate(TEXTS)}


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words)] if 0 < len(words) < 3 else [" ".join(words[i : i + 3]) for i in range(len(words) - 2)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, max_bits):
    root = {d: d for d in prints}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= max_bits:
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {d: find(d) for d in prints}


def test_fingerprints_and_components(docs, texts):
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    prints = {d: plain_fingerprint(t) for d, t in texts.items()}
    roots = plain_components(prints, 2)
    assert got == {d: (f"{prints[d]:016x}", roots[d]) for d in texts}
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == set(roots.values())


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_links_connect_all_fingerprints_within_the_distance(spark, max_bits):
    # Made-up fingerprints: chains of one- to four-bit steps and a full ball around one value.
    values = [0, 1, 3, 7, 0b11111, 1 << 63, 3 << 62, 0b1111 << 40, 0b11110001 << 40] + [(0xF0F0 << 30) ^ (1 << b) for b in range(64)]
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    from ferrite.llm.components import connected_components

    frame = spark.createDataFrame([(v,) for v in signed], "print long")
    plain = plain_components({v: v & (2**64 - 1) for v in signed}, max_bits)
    # Table entries of more than two fingerprints are full in the second run, which most of these share.
    for full in (simhash.FULL, 2):
        roots = {r.node: r.root for r in connected_components(simhash.links(frame, max_bits, full=full)).collect()}
        assert {v: roots.get(v, v) for v in signed} == plain


def test_long_chains_of_links_keep_a_planned_size(spark):
    """The planner's estimate of the result follows its rows, however many rounds it took."""
    from ferrite.llm.components import connected_components

    ends = spark.range(60).selectExpr("xxhash64(id) as a", "xxhash64(id + 1) as b")
    roots = connected_components(ends.selectExpr("greatest(a, b) as high", "least(a, b) as low"))
    assert roots.count() == 60 and roots.select("root").distinct().count() == 1
    assert roots._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1 << 32


def test_a_large_group_of_near_copies_does_not_pair_up(spark):
    """Made-up fingerprints: 2,000 that share half their bits; links grow with their number, not its square."""
    frame = spark.range(2000).selectExpr("(id ^ shiftright(id, 1)) as print")
    found = simhash.links(frame, 2)
    assert found.count() < 65 * 2000 and found.where("bit_count(high ^ low) > 2").count() == 0


def test_exact_groups(docs, texts):
    groups = defaultdict(list)
    for d, t in texts.items():
        groups[t].append(d)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_dedup.duplicate_groups(docs).collect()}
    same = {d: (max(groups[t]), len(groups[t]), d == max(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for d, t in texts.items()}
    assert got == same
    repeated = exact_dedup.duplicate_groups(docs.unionByName(docs), log2_bits=40)
    assert repeated.where("kept").count() == len(groups)
    # A filter of 64 bits is full of false hits; the result is the same.
    for bits in (6, 26):
        left = exact_dedup.drop_repeats(docs, log2_bits=bits)
        assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == sorted(max(g) for g in groups.values())


def test_token_counts_equal_the_library(docs, texts):
    path = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.token_counts(docs, path).collect()}
    assert got == {d: (len(t.encode()), len(library.encode(t, add_special_tokens=False).ids)) for d, t in texts.items()}


def test_token_counts_stay_with_their_documents_when_rows_change_places(docs, texts):
    def shuffled(batches):
        rows = [row for batch in batches for row in batch.to_pylist()]
        yield pa.RecordBatch.from_pylist(random.sample(rows, len(rows)), pa.schema({"doc_id": pa.int64(), "text": pa.string()}))

    path = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    moving = docs.select("doc_id", "text").coalesce(1).mapInArrow(shuffled, "doc_id long, text string")
    got = sorted((r.doc_id, r.n_bytes, r.n_tokens) for r in token_counts.token_counts(moving, path).collect())
    assert got == [(d, len(t.encode()), len(library.encode(t, add_special_tokens=False).ids)) for d, t in texts.items()]


@pytest.mark.parametrize("least", [2, 8, 10**9])
def test_common_and_rare_pre_tokens_add_up(spark, monkeypatch, least):
    """Pre-tokens summed in place, shuffled, or some of each; a word is common in one partition and rare in another."""
    monkeypatch.setattr(token_counts, "COMMON_DOCUMENTS", least)
    path = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = {n: f"the word{n % 50} {'often ' * (n % 7)}zyxw{n}qq " + ("early" if n < 150 or n == 390 else "late") for n in range(400)}
    frame = spark.createDataFrame(sorted(texts.items()), "doc_id long, text string").repartitionByRange(4, "doc_id")
    got = {r.doc_id: r.n_tokens for r in token_counts.token_counts(frame, path).collect()}
    assert got == {n: len(library.encode(t, add_special_tokens=False).ids) for n, t in texts.items()}


def test_ids_and_decoded_text_equal_the_library(docs, texts):
    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for r in bpe.encode_documents(docs, path, decoded=True).collect():
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert (r.ids, r.decoded) == (ids, library.decode(ids, skip_special_tokens=False))


def test_tokens_of_random_texts_equal_the_library():
    # Made-up texts of letters, signs and white space that tokenizers treat in special ways.
    pick = random.Random(7)
    parts = [*"abXYZ 019'.,!-_#  \n\t\r\x0b\x0c\x1c\x85\xa0\u3000éÉßİıΣςΟ데ａ👍🏽½٣ǅﬁ", "A\u030a", "\u200d", "<|endoftext|>", "<|startoftext|>", "'s", "'LL", "</w>", "<|", "ing"]
    made = ["".join(pick.choices(parts, k=pick.randrange(40))) for _ in range(5000)]
    random_texts = pa.array([*made, "a \xa0 \xa0", "\xa0 \xa0 b", "a\n \n b", "\t "])

    path = vocabulary("word_bpe_49k.json")
    encoded = Tokenizer.from_file(path).encode_batch(random_texts.to_pylist(), add_special_tokens=False)
    assert bpe.cut_encoder(path).encode(random_texts).to_pylist() == [e.ids for e in encoded]

    path = vocabulary("byte_bpe_50k.json")
    counter = token_counts.piece_counter(path)
    pre_tokens, code, text, often = token_counts.tally(counter, random_texts)
    counted = np.bincount(text, weights=often * counter.pieces(pre_tokens)[code], minlength=len(random_texts))
    assert counted.tolist() == [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(random_texts.to_pylist(), add_special_tokens=False)]


def test_a_word_is_cut_only_where_no_token_joins(spark):
    encoder = bpe.cut_encoder(vocabulary("word_bpe_49k.json"))
    vocab = {t.removesuffix("</w>") for t in encoder.tokenizer.get_vocab()}
    pieces = encoder.fragments("the")
    assert pieces == ["the"]
    cut = next((a, b) for a in encoder.letters.values() for b in "qxz" if (a, b) not in encoder.joined)
    assert encoder.fragments("".join(cut)) == list(cut) and not any("".join(cut) in t for t in vocab if len(t) > 1 and "<|" not in t)


def test_quality_measures_policies_and_ablation(docs, texts):
    def measures(text):
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        again = {k for i, w in enumerate(windows) if often[w] > 1 for k in range(i, i + 8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines), len(lines) - len(set(lines)), len(again)

    ledger = quality_rules.rule_ledger(docs).cache()
    rows = ledger.collect()
    assert {r.doc_id: tuple(r[m] for m in quality_rules.MEASURES) for r in rows} == {d: measures(t) for d, t in texts.items()}
    kept = {r.doc_id for r in rows if not r.failures & quality_rules.mask("web-1")}
    left = quality_rules.keep_passing(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == kept and 0 in kept
    cost = {r.rule: (r.rejected, r.rejected_alone) for r in quality_rules.ablation(ledger).collect()}
    for n, rule in enumerate(quality_rules.RULES):
        assert cost[rule] == (sum(r.failures >> n & 1 for r in rows), sum(r.failures == 1 << n for r in rows))


def test_mix_meets_its_targets_and_repeats_itself(spark):
    # Made-up documents: one source with most words, a tiny one, one without a name, and some without words.
    rows = [(n, "w " * (n % 97 + 1), "big") for n in range(600)] + [(n, "w " * 40, "mid") for n in range(600, 700)]
    rows += [(700, "w w w", "tiny"), (701, "w " * 500, None), (702, None, "mid"), (703, " ", "void")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix_sources(frame, block_words=16, shard_slots=64)
    taken = mix.taken().collect()
    assert sorted(r.doc_id for r in taken) == list(range(704)) and all(r.taken <= 3 * r["size"] for r in taken)
    targets, sums = {r.source: r.target for r in taken}, Counter()
    for r in taken:
        sums[r.source] += r.taken
    assert all(abs(sums[s] - t) <= 1 for s, t in targets.items())
    assert abs(sum(targets.values()) - sum(r["size"] for r in taken)) < 1e-6 and targets["tiny"] == 9
    slots = [(r.shard, r.slot, r.row, r.from_word) for r in mix.picks.collect()]
    assert len(slots) == len(set(slots))
    again = mixing.mix_sources(frame.repartition(7), block_words=16, shard_slots=64).taken()
    assert {(r.doc_id, r.taken) for r in again.collect()} == {(r.doc_id, r.taken) for r in taken}
    whole = mixing.mixed_documents(frame)
    assert whole.columns == frame.columns and max(Counter(r.doc_id for r in whole.collect()).values()) <= 3


def test_documents_without_an_id_come_in_the_mix(spark):
    rows = [(None, f"w{n} " * 40, "a" if n % 2 else None) for n in range(40)] + [(n, "w " * 40, "b") for n in range(20)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mixed_documents(frame, block_words=16, weights=(1,)).collect()
    # The sources are as large as their targets, so each document comes once.
    assert Counter(map(tuple, mixed)) == Counter(rows)


def test_permutation_is_one():
    for size in (1, 2, 3, 17, 1000):
        sent = mixing.permuted(np.arange(size), np.full(size, size), np.full(size, 5))
        assert sorted(sent) == list(range(size))


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "</p>";</script></head><body class="has-sidebar">
<nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies.</div>
<article><header><h1>Caf&eacute;  au<br>lait</h1></header><p>First <b>bold</b>
text<p>Second &lt;one&gt;<form><label>Mail</label><input></form></article>
<section id="comments"><article class="comment"><p>""" + "I don't agree at all. " * 50 + """</p></article></section>
<aside>Also read</aside><footer>&copy; us</footer></body></html>"""


def test_main_text_of_pages(spark):
    pages = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "plain &amp; simple"), (5, "u", PAGE[: PAGE.index("</article>")])]
    # Made-up damage: unknown declarations, end tags of nothing, and a comment that never ends.
    pages += [(6, "u", PAGE.replace("<p>First", "<![x y]><![ %z ]></i></td><p>First")), (7, "u", "<p>seen</p><!-- <p>not seen</p>"), (8, "u", "<b>" * 20_000 + "x" + "</i>" * 20_000)]
    got = {r.page_id: (r.text, r.n_chars) for r in html_text.page_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    article = "Café au lait\nFirst bold text\nSecond <one>"
    assert got == {1: (article, len(article)), 2: ("", 0), 3: ("", 0), 4: ("plain & simple", 14), 5: (article, len(article)), 6: (article, len(article)), 7: ("seen", 4), 8: ("x", 1)}


def test_layout_named_after_a_sidebar_keeps_its_article():
    text = "<p>" + "Owls watch from an old oak. " * 9 + "</p>"
    read = ("Owls watch from an old oak. " * 9).strip()
    side = '<div class="sidebar"><p>Also read this.</p></div><div id="comments"><article id="comment-1"><p>' + "No! " * 200 + "</p></article></div>"
    for inside, expected in ((f"<article>{text}</article>", read), (f"<div><h1>Owls</h1>{text}</div>", "Owls\n" + read), (f"<div>{text}</div>", read), (f"<main>{text}</main>", read)):
        assert html_text.main_text(f'<body><div id="page" class="site has-sidebar">{inside}{side}</div></body>') == expected
    assert html_text.main_text(f'<body><article><div class="share-text">{text}</div></article>{side}</body>') == read


def test_short_text_beside_the_longest_block_is_kept():
    def paragraphs(number, length):
        return "".join(f"<p>{'owl ' * (length // 4)}</p>" for _ in range(number))

    links = '<div><a href="/a">Owls</a> <a href="/b">Oaks</a></div>'
    title = "Wise owls that watch from an old oak tree"
    for page in (f"<h1>{title}</h1><div>{paragraphs(10, 200)}</div>", f"<div><h1>{title}</h1>{links}</div><div><div>{paragraphs(10, 200)}</div></div>"):
        text = html_text.main_text(f"<body>{links}{page}</body>")
        assert text.startswith(title) and text.count("owl ") + text.count("owl\n") >= 490
    text = html_text.main_text(f"<body>{links}<div>{paragraphs(10, 200)}</div><div>{paragraphs(3, 100)}</div></body>")
    assert [len(line) for line in text.split("\n")] == [199] * 10 + [99] * 3


def test_forms_around_the_page_and_telling_names_keep_their_text():
    """Made-up pages: one inside a server form, one whose parts are named after their own text."""
    body = " ".join(["Every word of this paragraph belongs to the article."] * 6)
    inner = f"<h1>Title</h1><p>{body}</p><form><p>Write to us</p><label>Name</label><input><button>Send</button></form><p>{body} End.</p>"
    assert html_text.main_text(f'<body><form id="aspnetForm" action="/"><input type="hidden" value="x">{inner}</form></body>') == f"Title\n{body}\n{body} End."
    named = (
        '<section id="related-work"><h2 id="social-history">History</h2><p class="share-price">It cost 5.</p></section>'
        '<div class="related-stories"><a href="/1">Other story</a> <a href="/2">One more</a></div><div class="ad-slot">Buy this</div>'
        '<div class="newsletter">Get our letter</div>'
    )
    for tag in ("article", "div"):
        assert html_text.main_text(f"<body><{tag}><h1>Title</h1><p>{body}</p>{named}</{tag}></body>") == f"Title\n{body}\nHistory\nIt cost 5."


def test_a_very_long_page_is_read_whole():
    """A made-up page of 40,000 paragraphs, deep inside other elements."""
    lines = [f"Line {n} of the page." for n in range(40_000)]
    page = "<div>" * 3000 + "".join(f"<p>{line}" for line in lines)
    assert html_text.main_text(page) == "\n".join(lines)


def test_archives_give_back_every_payload(spark):
    # Made-up payloads: some look like records or chunk framing, one is longer than a segment.
    tricky = "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nxyz\r\n0\r\n\r\n"
    payloads = {1: tricky * 9, 2: "ü" * 5000, 3: "same", 4: "same", 5: "", 6: None, 7: "WARC/1.1\r\n" * 300, -8: "\r\n"}
    pages = spark.createDataFrame([(k, None if k == 2 else f"http://x/{k}\r\nEvil: 1", v) for k, v in payloads.items()], "page_id long, url string, html string")
    path = work_dir(spark, "test-archive")
    warc.write_archive(pages, path, segment_bytes=700)
    whole = warc.reassemble(warc.read_records(spark, path)).cache()
    assert whole.where("not complete").count() == 0
    read = {int(re.match(r"<urn:page:(-?\d+):", r.record_id)[1]): bytes(r.payload) for r in whole.where("type = 'response'").collect()}
    assert read == {k: (payloads[k] or "").encode() for k in (1, 2, 3, 5, 7, -8)}
    listed = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc.archived_pages(whole).collect()}
    first = {4: 3, 6: 5}
    for k, v in payloads.items():
        body = (v or "").encode()
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert listed[k] == (len(body), digest, "revisit" if k in first else "response", first.get(k))


def test_repeated_pages_come_back_as_often_as_written(spark):
    rows = [(1, "u", "z" * 3000), (1, "u", "z" * 3000), (2, "u", "z" * 3000), (3, "u", "short"), (3, "u", "short"), (4, "u", "short")]
    path = work_dir(spark, "test-archive-repeats")
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), path, segment_bytes=700)
    listed = warc.archived_pages(warc.reassemble(warc.read_records(spark, path))).collect()
    assert sorted((r.page_id, r.payload_bytes, r.refers_to or 0) for r in listed) == [(1, 3000, 0)] * 2 + [(2, 3000, 1)] + [(3, 5, 0)] * 2 + [(4, 5, 3)]


def test_pages_without_an_id_are_archived(spark):
    rows = [(None, "u", "z" * 3000), (None, "v", "z" * 3000), (None, None, "short"), (None, "w", "same"), (7, "w", "same")]
    path = work_dir(spark, "test-archive-unnumbered")
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), path, segment_bytes=700)
    listed = warc.archived_pages(warc.reassemble(warc.read_records(spark, path))).collect()
    found = sorted((r.page_id or 0, r.payload_bytes, r.record_type, r.refers_to or 0) for r in listed)
    assert found == [(0, 4, "revisit", 7), (0, 5, "response", 0), (0, 3000, "response", 0), (0, 3000, "response", 0), (7, 4, "response", 0)]


def test_long_pages_that_share_an_id_stay_apart(spark):
    path = work_dir(spark, "archive")
    pages = ["a" * 5000, "b" * 6000, "b" * 6000, "c"]
    rows = spark.createDataFrame([(7, "u", pages[0]), (7, "u", pages[1]), (8, "u", pages[2]), (7, "u", pages[3])], "page_id long, url string, html string")
    warc.write_archive(rows, path, segment_bytes=1000)
    got = {(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in warc.archived_pages(warc.reassemble(warc.read_records(spark, path))).collect()}
    assert got == {(7, 5000, "response", None), (7, 6000, "response", None), (8, 6000, "revisit", 7), (7, 1, "response", None)}


def test_both_versions_are_read_from_one_file(spark, tmp_path):
    """Made-up records as other writers store them: two of version 1.0, one of 1.1, and one whose text names a version."""
    bodies = {"a": b"HTTP/1.1 200 OK\r\n\r\n<p>one</p>", "b": b"two\r\n\r\nlines", "c": b"HTTP/1.0 200 OK\r\n\r\nthree", "d": b"about WARC/1.0 files"}
    records = [
        f"WARC/1.{version}\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x:{name}>\r\nContent-Length: {len(bodies[name])}\r\n\r\n".encode() + bodies[name] + b"\r\n\r\n"
        for name, version in zip("abcd", (0, 0, 1, 0))
    ]
    (tmp_path / "made-up.warc").write_bytes(b"".join(records))
    got = {r.record_id: (r.complete, r.payload and bytes(r.payload)) for r in warc.reassemble(warc.read_records(spark, str(tmp_path))).collect()}
    assert got == {"<urn:x:a>": (True, b"<p>one</p>"), "<urn:x:b>": (True, bodies["b"]), "<urn:x:c>": (True, b"three"), "<urn:x:d>": (False, None)}


def test_a_missing_segment_is_noticed(spark):
    path = work_dir(spark, "test-archive-gap")
    warc.write_archive(spark.createDataFrame([(1, "u", "z" * 3000)], "page_id long, url string, html string"), path, segment_bytes=700)
    records = warc.read_records(spark, path)
    for gap in (1, 2, 5):
        row = warc.reassemble(records.where(F.col("segment") != gap)).first()
        assert not row.complete and row.payload is None


def test_quality_scores_on_held_out_rows(spark):
    # Made-up texts: prose from a fixed word list against symbol-ridden repeats.
    words = BASE.split()
    good = [(n, " ".join(words[(n * 7 + k * k) % len(words)] for k in range(40 + n % 30)), 1) for n in range(300)]
    bad = [(n, "*** ".join([words[n % len(words)]] * (20 + n % 9)) + " $$$ buy", 0) for n in range(300, 420)]
    rows = spark.createDataFrame(good + bad + [(500, None, None), (501, "", None)], "doc_id long, text string, quality int")
    labels = rows.select("doc_id", "quality", F.lit(0).alias("toxic"))
    scored = quality_model.quality_scores(rows.select("doc_id", "text"), labels).join(labels, "doc_id").collect()
    assert len(scored) == 422 and all(0 <= r.score <= 1 for r in scored)
    held = [r for r in scored if r.held_out and r.quality is not None]
    assert len(held) > 80 and sum(r.predicted == r.quality for r in held) / len(held) > 0.95
    flipped = labels.withColumn("quality", F.when(quality_model.is_held_out(F.col("doc_id")), 1 - F.col("quality")).otherwise(F.col("quality")))
    again = quality_model.quality_scores(rows.select("doc_id", "text"), flipped).collect()
    assert {r.doc_id: r.score for r in again} == {r.doc_id: r.score for r in scored}


def test_empty_tables(spark, docs):
    none = docs.where("false")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    path = work_dir(spark, "test-archive-empty")
    warc.write_archive(pages, path)
    results = [
        simhash.near_duplicates(none), simhash.drop_near_duplicates(none), exact_dedup.duplicate_groups(none), exact_dedup.drop_repeats(none),
        token_counts.token_counts(none, vocabulary("byte_bpe_50k.json")), bpe.encode_documents(none, vocabulary("word_bpe_49k.json")),
        quality_rules.rule_ledger(none), mixing.mix_sources(none).taken(), mixing.mixed_documents(none), html_text.page_texts(pages),
        quality_model.quality_scores(none, labels), warc.archived_pages(warc.reassemble(warc.read_records(spark, path))),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_missing_and_repeated_ids(spark):
    rows = spark.createDataFrame([(None, BASE, "a"), (None, BASE, "a"), (1, BASE, None), (1, BASE, None), (None, "x", "a")], "doc_id long, text string, source string")
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in simhash.near_duplicates(rows).collect()) == [(0, 0), (0, 1), (0, 1), (1, 1), (1, 1)]
    assert sorted((r.keep_id or 0, r.group_size) for r in exact_dedup.duplicate_groups(rows).collect()) == [(0, 1)] + [(1, 4)] * 4
    assert exact_dedup.drop_repeats(rows).count() == 2
    assert token_counts.token_counts(rows, vocabulary("byte_bpe_50k.json")).count() == 5
    assert mixing.mix_sources(rows).taken().count() == 5
