"""Text jobs against brute-force versions, on small texts made up for the tests."""

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storepulse.llm import mixing, token_files, warc
from storepulse.llm.decontamination import mark_contamination
from storepulse.llm.line_dedup import remove_repeated_lines
from storepulse.llm.main_text import extract, extract_main_text
from storepulse.llm.ngram_join import Similarity, likely_in, ngram_sets, signatures, similar_groups
from storepulse.llm.pretokens import PretokenEncoder, tokenizer_settings
from storepulse.llm.quality import score_quality
from storepulse.llm.textscan import span_hashes, text_slices
from storepulse.llm.token_counts import count_tokens
from storepulse.llm.vector_links import link_vectors

DOCUMENT = "doc_id long, text string, source string, copy int"
PIECES = ["a", "B", "the ", " the", "'s", "'", " ", "  ", "\n", "\t", "é", "²", "1", "!", "<|endoftext|>", "<|", "日本", "😀", "\x85"]


@pytest.fixture(scope="module")
def settings():
    return tokenizer_settings(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    odd = [None, "", " ", "\n\n", "x" * 50_000, "word " * 20_000]
    return odd + ["".join(draw.choices(PIECES, k=draw.randint(1, 30))) for _ in range(300)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, text, f"s{i % 3}", 9) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[10], (None, "no key", None, None)], DOCUMENT)


def encoded(settings, text):
    return Tokenizer.from_str(settings).encode(text or "", add_special_tokens=False).ids


def test_pretokens_give_the_library_s_ids(settings, texts):
    got = []
    for ids, counts in PretokenEncoder(settings).encode(pa.array(texts)):
        got += [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
    assert got == [encoded(settings, text) for text in texts]


def test_patterned_words_keep_their_own_ids(settings):
    # Thue-Morse words: their sums of letters, weighted by powers of any odd number, agree modulo 2 to the 64.
    turns = [i.bit_count() % 2 for i in range(1024)]
    texts = ["".join("ab"[turn ^ other] for turn in turns) for other in (0, 1)]
    plain = Tokenizer.from_str(settings)
    ids = np.concatenate([own for own, _ in PretokenEncoder(settings).encode(pa.array(texts))])
    assert ids.tolist() == [x for text in texts for x in plain.encode(text, add_special_tokens=False).ids]
    starts = np.array([0, 1024])
    codes = np.frombuffer("".join(texts).encode(), np.uint8).astype(np.uint64)
    one, other = span_hashes(codes, starts, starts + 1024)
    later = span_hashes(np.append(np.ones(1 << 20, np.uint64), codes), starts + (1 << 20), starts + (1 << 20) + 1024)
    assert one != other and later.tolist() == [one, other]


def test_token_files_round_trip(spark, scratch, settings, documents):
    token_files.write_token_files(documents, f"file://{scratch}/ids", settings, 2, rows_per_shard=50, ids_per_file=4000)
    rows = sorted(token_files.read_token_files(spark, f"file://{scratch}/ids").collect(), key=lambda r: r.start)
    ids = {(r.doc_id, r.text): encoded(settings, r.text) + [2] for r in documents.collect()}
    expected = sorted((k[0] is not None, k[0] or 0, len(v), zlib.crc32(np.array(v, "<u4").tobytes())) for k, v in ids.items())
    got = [(r.doc_id is not None, r.doc_id or 0, r.n_tokens, r.ids_crc32) for r in rows]
    assert sorted(set(got)) == expected and len(got) == documents.count()
    assert [g[:2] for g in got] == sorted(g[:2] for g in got)
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:i]) for i in range(len(rows))]


@pytest.mark.parametrize("top", [1, 2, 300, 50_000, 2**32 - 1])
def test_blocks_round_trip(top):
    ids = np.random.default_rng(1).integers(0, top, 5000, dtype=np.uint32)
    ids[::97] = top
    blocks = token_files.pack_blocks(ids, 0.9)
    starts = np.cumsum([0, *map(len, blocks)])[:-1]
    assert (token_files.unpack_blocks(b"".join(blocks), starts)[:5000] == ids).all()


def test_token_counts(settings, documents):
    got = sorted((r.doc_id or -1, r.n_bytes, r.n_tokens) for r in count_tokens(documents, settings).collect())
    rows = documents.collect()
    assert got == sorted((r.doc_id or -1, len((r.text or "").encode()), len(encoded(settings, r.text))) for r in rows)


def test_archives_round_trip(spark, scratch):
    pages = [(3, "http://a/x y", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "http://b", None), (5, "u", ""), (None, "n", "z")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    hashes = []
    for run in ("one", "two"):
        warc.write_warc(table, f"file://{scratch}/{run}", bytes_per_file=600)
        names = sorted(x for x in os.listdir(f"{scratch}/{run}") if x.endswith(".gz"))
        hashes.append([(x, hashlib.sha1(open(f"{scratch}/{run}/{x}", "rb").read()).hexdigest()) for x in names])
    assert hashes[0] == hashes[1] and len(hashes[0]) > 1
    rows = {r.page_id: r for r in warc.read_warc(spark, f"file://{scratch}/one").collect()}
    assert {k: (r.record_type, r.refers_to, r.payload_bytes) for k, r in rows.items()} == {
        None: ("response", None, 1),
        1: ("response", None, 9),
        2: ("response", None, 0),
        3: ("revisit", 1, 9),
        5: ("revisit", 2, 0),
    }
    assert rows[2].payload_digest == warc.base32_sha1(b"")


def test_main_text(spark):
    page = """<body><div class="menu"><a href=/>Home</a></div><div id=main><h1>A head&shy;line</h1><div><p>First &amp; long
      paragraph of the article.<p>Second<br>one with <b>more</b> text in it.</div><div class=comments><p>I disagree with all of
      this, at length.</div></div><form>Name</form><footer>Imprint</footer><script>if (a < b) {"</p>"}</script>"""
    blocks = ["A head\xadline", "First & long paragraph of the article.", "Second one with more text in it."]
    assert extract(page) == "\n\n".join(blocks)
    rows = extract_main_text(spark.createDataFrame([(1, "u", page), (2, None, None), (None, "v", "")], "page_id long, url string, html string"))
    assert sorted(r.n_chars for r in rows.collect()) == [0, 0, len("\n\n".join(blocks))]


def test_headline_and_short_sections_stay_beside_long_paragraphs():
    headline, short = "A headline of about fifty characters, as many have", "A short section."
    column = [f"{number} paragraph. " + "It has some words of the article. " * 9 for number in ("First", "Second", "Third")]
    inner = f"<h1>{headline}</h1><div>{''.join(f'<p>{x}</p>' for x in column)}</div><div><h2>Note</h2><p>{short}</p></div>"
    expected = "\n\n".join([headline, *(x.strip() for x in column), "Note", short])
    links = "<div><a href=/a>Another page</a> <a href=/b>One more page</a></div>"
    for page in (f"<div>{links}{inner}</div>", f"{links}<main>{inner}</main>", f"{links}<div role=main>{inner}</div>", links + inner):
        assert extract(page) == expected


def test_repeated_lines_go_and_first_ones_stay(spark):
    rows = [(1, "a\nb\n\nc\nd", "s", 1), (2, "x\na\nb\nc\ny", "s", 1), (3, "r\nr\nr\nr\nr", "s", 1), (4, "a\nb", "s", 1), (5, None, "s", 1)]
    got = {r.doc_id: (r.text, r.removed_lines) for r in remove_repeated_lines(spark.createDataFrame(rows, DOCUMENT)).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("x\ny", 3), 3: ("r", 4), 4: ("a\nb", 0), 5: (None, 0)}


def test_repeated_passages_of_few_lines_go(spark):
    draw = random.Random(6)
    passage = [" ".join(draw.choices(["sun", "moon", "star", "Mr.", "sky"], k=draw.randint(2, 30))) + "." for _ in range(5)]
    long = " ".join([*passage, " ".join(f"w{i}" for i in range(50))])
    rows = [(1, "one line", "s", 1), (2, "one line", "s", 1), (3, "two\n\nlines", "s", 1), (4, " two\nlines", "s", 1)]
    rows += [(5, f"before\n{long}", "s", 1), (6, f"{long}\nafter", "s", 1), (7, f"This sentence has eight words of its own. {long}", "s", 1)]
    got = {r.doc_id: (r.text, r.removed_lines) for r in remove_repeated_lines(spark.createDataFrame(rows, DOCUMENT)).collect()}
    assert {k: got[k] for k in (1, 3, 5)} == {k: (rows[k - 1][1], 0) for k in (1, 3, 5)}
    assert {k: got[k] for k in (2, 4, 6)} == {2: ("", 1), 4: ("", 2), 6: ("after", 1)}
    assert got[7] == ("This sentence has eight words of its own.", 1)


def test_mixture_meets_its_weights(spark):
    rows = [(i, "t" * 10, None if i % 10 == 0 else f"s{i % 2}", 5) for i in range(20_000)]
    documents = spark.createDataFrame(rows, DOCUMENT)
    sizes = mixing.source_sizes(documents)
    weights = spark.createDataFrame([(None, 1.0), ("s0", 1.0), ("s1", 2.0)], "source string, weight double")
    mixed = mixing.mix_sources(documents, mixing.repetition_rates(sizes, weights, 1.0), 3)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts == {None: pytest.approx(5000, rel=0.05), "s0": pytest.approx(5000, rel=0.05), "s1": pytest.approx(10_000, rel=0.05)}
    assert sorted(mixed.columns) == sorted(documents.columns)


WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_benchmark_windows(spark):
    draw = random.Random(2)
    items = [(i, " ".join(draw.choices("abcd", k=draw.choice([2, 5, 13, 20])))) for i in range(9)] + [(None, "a b"), (3, None)]
    rows = [(i, draw.choice([" ", ", "]).join(draw.choices("ABcdz", k=draw.randint(0, 60))), "s", 1) for i in range(200)]
    rows += [(900, None, "s", 1), (901, items[2][1], "s", 1)]
    windows = defaultdict(set)
    for item, text in items:
        words = WORDS.findall((text or "").lower())
        for start in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[start : start + 13])].add("null" if item is None else str(item))
    expected = {}
    for key, text, *_ in rows:
        words, hit, found = WORDS.findall((text or "").lower()), set(), set()
        for size in set(map(len, windows)):
            for start in range(len(words) - size + 1):
                if tuple(words[start : start + size]) in windows:
                    hit |= set(range(start, start + size))
                    found |= windows[tuple(words[start : start + size])]
        expected[key] = (len(words), len(hit), sorted(found))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    marked = mark_contamination(spark.createDataFrame(rows, DOCUMENT), benchmark).collect()
    assert {r.row.doc_id: (r.n_words, r.n_hit, r["items"]) for r in marked} == expected
    assert mark_contamination(spark.createDataFrame(rows, DOCUMENT), benchmark.limit(0)).where("n_hit > 0").count() == 0


def groups_of(links, keys):
    leader = {key: key for key in keys}
    for _ in keys:
        for a, b in links:
            leader[a] = leader[b] = min(leader[a], leader[b])
    return leader


def test_similar_groups(spark):
    draw = random.Random(4)
    rows = []
    for family in range(12):
        words = [f"w{draw.randrange(300)}" for _ in range(draw.choice([2, 12, 60, 400]))]
        for _ in range(6):
            words = list(words)
            for _ in range(draw.randint(0, max(1, len(words) // 40))):
                words[draw.randrange(len(words))] = f"v{draw.randrange(300)}"
            rows.append((len(rows), draw.choice([" ", "\n"]).join(words).upper(), "s", 1))
    rows += [(500, None, "s", 1), (501, " ", "s", 1), (None, rows[0][1], "s", 1)]
    sets = {}
    for key, text, *_ in rows[:-1]:
        words = (text or "").split()
        sets[key] = {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b]) and sets[b]]
    got = similar_groups(spark.createDataFrame(rows, DOCUMENT), Similarity(3, 80, 100)).collect()
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == groups_of(links, sets)
    assert {r.doc_id: r.n_shingles for r in got if r.doc_id is not None} == {k: len(v) for k, v in sets.items()}


@pytest.mark.parametrize("similarity", [Similarity(5, 80, 100), Similarity(3, 90, 100), Similarity(2, 40, 100)])
def test_small_linked_sets_always_share_a_signature(similarity):
    draw = random.Random(9)
    texts = []
    for i in range(6000):
        words = [f"w{draw.randrange(10**6)}" for _ in range(8 if i % 2 else draw.randint(1, 50))]
        texts += [" ".join(words), " ".join([*words[i % 3 // 2 :], "more"])]
    linked = 0
    for _, _, data, offsets in text_slices(pa.array(texts)):
        hashes, sizes = ngram_sets(data, offsets, similarity.words)
        sets = [set(part.tolist()) for part in np.split(hashes, np.cumsum(sizes)[:-1])]
        marks = defaultdict(set)
        for mark, owner in zip(*(x.tolist() for x in signatures(hashes, sizes, similarity)), strict=True):
            marks[owner].add(mark)
        for i in range(len(sets) - 1):
            if similarity.whole * len(sets[i] & sets[i + 1]) >= similarity.part * len(sets[i] | sets[i + 1]):
                linked += 1
                assert marks[i] & marks[i + 1]
    assert linked > 1000


def test_vector_links(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(60, 16))
    vectors = np.repeat(centres, 5, axis=0) + draw.normal(scale=0.15, size=(300, 16))
    vectors[7] = vectors[6]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16)]
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    np.fill_diagonal(near, False)
    got = {r.vec_id: r for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    found = np.array([got[i].n_links for i in range(300)])
    assert (found <= near.sum(axis=1)).all() and found.sum() >= 0.95 * near.sum()
    assert all(got[i].n_links == 0 and got[i].kept and got[i].component_id == i for i in range(900, 904))


def test_quality_on_held_out_rows(spark):
    draw = random.Random(8)
    rows = []
    for i in range(900):
        words = [f"{draw.choice('abcdefgh')}{draw.choice('aeiou')}" for _ in range(draw.randint(5, 80))]
        rows.append((i, " ".join(words) if i % 3 else " !! ".join(words).upper(), "s", 1))
    documents = spark.createDataFrame([*rows, (5000, None, "s", 1)], DOCUMENT)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)], "doc_id long, quality int")
    scores = {r.row.doc_id: r.score for r in score_quality(documents, labels).collect()}
    assert sum((scores[i] >= 0.5) == (i % 3 > 0) for i in range(600, 900)) >= 290
    assert 0 <= scores[5000] <= 1
    assert {r.score for r in score_quality(documents, labels.limit(0)).collect()} == {0.5}


def test_empty_tables(spark, scratch, settings):
    none = spark.createDataFrame([], DOCUMENT)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    token_files.write_token_files(none, f"file://{scratch}/ids", settings, 2)
    warc.write_warc(pages, f"file://{scratch}/warc")
    results = [
        token_files.read_token_files(spark, f"file://{scratch}/ids"),
        warc.read_warc(spark, f"file://{scratch}/warc"),
        count_tokens(none, settings),
        remove_repeated_lines(none),
        similar_groups(none, Similarity(5, 80, 100)),
        score_quality(none, spark.createDataFrame([], "doc_id long, quality int")),
        link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")),
        mixing.mix_sources(none, mixing.repetition_rates(mixing.source_sizes(none), spark.createDataFrame([], "source string, weight double"), 1.0), 1),
        mark_contamination(none, spark.createDataFrame([], "item_id long, text string")),
        extract_main_text(pages),
    ]
    assert [x.count() for x in results] == [0] * len(results)


def test_filter_keeps_every_chosen_row_and_few_others(spark):
    rows = spark.range(-3000, 3000).selectExpr("IF(id = 0, NULL, id) AS doc_id", "'x' AS text")
    chosen = rows.where("doc_id % 7 = 0").select(F.col("doc_id").alias("doc"))
    kept = likely_in(rows, "doc_id", chosen)
    wanted = {row.doc for row in chosen.collect()}
    found = {row.doc_id for row in kept.collect()}
    assert kept.columns == rows.columns and wanted <= found and len(found) < len(wanted) + 20
    assert likely_in(rows, "doc_id", chosen.limit(0)).count() == 0
