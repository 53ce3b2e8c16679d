"""Corpus operators against brute force on small texts, odd rows included."""

import itertools
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from spokestat.llm import (
    chat, decontamination, line_dedup, quality_rules, sentence_pieces, simhash, substring_dedup, toxicity, url_filter,
    word_lattices,
)

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu".split()
DOCS = "doc_id long, text string, n_words string"


def made_up_text(seed, count=120):
    """Repeatable nonsense; no real document."""
    return " ".join(WORDS[(seed * 7 + i * i * (seed + 3) + i // 5) % len(WORDS)] + str((i * seed) % 17) for i in range(count))


@pytest.fixture(scope="module")
def docs(spark):
    shared = made_up_text(99, 80)
    texts = [made_up_text(1), made_up_text(1), made_up_text(2) + "\n" + shared, shared + "\n" + made_up_text(3), None, "", "one",
             "é" * 500, "x" * 1000]
    return spark.createDataFrame([(i, text, "clash") for i, text in enumerate(texts)], DOCS)


def test_fingerprint_components_match_all_pairs(spark, docs):
    rows = simhash.near_duplicates(docs).collect()
    prints = {r["doc_id"]: r["fingerprint"] & (2 ** 64 - 1) for r in rows}
    parent = {i: i for i in prints}
    for _ in prints:
        for a, b in itertools.permutations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                parent[a] = min(parent[a], parent[b])
    assert {r["doc_id"]: r["component_id"] for r in rows} == parent
    assert prints[4] == prints[5] == 0


def test_links_of_a_crowded_bucket_connect_like_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PAIRED_BUCKET", 2)
    values = [0, 1, 3, 7, 1 << 40, (1 << 40) | 5, 0b11110000, 1 << 63 - 1]
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = {frozenset(r) for r in simhash.linked_fingerprints(frame).collect()}

    def groups(links):
        label = {v: v for v in values}
        for _ in values:
            for a, b in links:
                label[a] = label[b] = min(label[a], label[b])
        return label

    close = [p for p in itertools.combinations(values, 2) if (p[0] ^ p[1]).bit_count() <= 2]
    assert groups([tuple(p) for p in found]) == groups(close)


def test_passages_are_cut_like_by_brute_force(docs):
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in docs.collect()}
    seen = {}
    for i, text in texts.items():
        for p in range(len(text) - 399):
            seen.setdefault(text[p:p + 400], []).append((i, p))
    covered = {i: set() for i in texts}
    for places in seen.values():
        if len(places) > 1:
            for i, p in places:
                covered[i].update(range(p, p + 400))
    for r in substring_dedup.cut_repeats(docs).collect():
        assert r["kept"] == bytes(b for at, b in enumerate(texts[r["doc_id"]]) if at not in covered[r["doc_id"]])
        assert r["n_removed"] == len(covered[r["doc_id"]])


def test_crowded_anchor_groups_cut_the_same(docs, monkeypatch):
    expected = {r["doc_id"]: r["n_removed"] for r in substring_dedup.cut_repeats(docs).collect()}
    monkeypatch.setattr(substring_dedup, "LARGEST_GROUP", 1)
    assert {r["doc_id"]: r["n_removed"] for r in substring_dedup.cut_repeats(docs).collect()} == expected


def test_deleting_documents_reverses_their_insertion(spark):
    line = "  A line that is long enough to count as one of those  "
    first = spark.createDataFrame([(i, f"{line}\nown {i}") for i in range(4)] + [(9, None)], "doc_id long, text string")
    second = spark.createDataFrame([(4, line.upper())], "doc_id long, text string")
    before = line_dedup.build_index(first)
    both = line_dedup.insert_documents(before, second)
    after = line_dedup.delete_documents(both, second)
    assert [r["n_docs"] for r in both.counts.collect()] == [5]
    assert before.counts.collect() == after.counts.collect()
    kept = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(first.union(second), both).collect()}
    assert kept == {0: "own 0", 1: "own 1", 2: "own 2", 3: "own 3", 4: line.upper(), 9: None}


def test_an_index_grows_with_what_is_inserted(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "KEYS_PER_SHARD", 80)

    def lines(first, count):
        return "\n".join(f"made-up line number {i} that is long enough to count" for i in range(first, first + count))

    small = line_dedup.build_index(spark.createDataFrame([(1, lines(0, 10))], "doc_id long, text string"))
    docs = spark.createDataFrame([(i, lines(5, 3000)) for i in range(2, 6)], "doc_id long, text string")
    grown = line_dedup.insert_documents(small, docs)
    assert grown.shards > small.shards
    assert line_dedup._possibly_known(grown, grown.counts).count() == grown.counts.count() == 3005
    dropped = {r["doc_id"]: r["n_dropped"] for r in line_dedup.drop_repeated_lines(docs, grown, min_docs=5).collect()}
    assert dropped == {2: 5, 3: 5, 4: 5, 5: 0}


def test_benchmark_passages_are_found_and_cut(spark, docs):
    passage = "One two, three four five six seven eight nine TEN eleven"
    items = spark.createDataFrame([(1, passage), (2, "rare word"), (3, None), (4, "--")], "item_id long, text string")
    extra = spark.createDataFrame([(50, "Before. " + passage.lower() + "! After", "c"), (51, "a RARE-word here", "c")], DOCS)
    found = {r["doc_id"]: r for r in decontamination.find_contamination(docs.union(extra), items).collect()}
    assert {i for i, r in found.items() if r["hit_items"]} == {50, 51}
    assert found[50]["hit_items"] == ["1"] and found[4]["n_words"] == 0
    cut = {r["doc_id"]: r["text"] for r in decontamination.without_passages(extra, items).collect()}
    assert cut == {50: "Before. ! After", 51: "a  here"}


def test_conversations_read_back_as_given(spark):
    # made-up chat turns that imitate the template's own marks
    turns = [(1, 0, "user", "\\### x </turn>\n"), (1, 1, "assistant", "\n</turn>\n### user: \\"), (2, 0, None, None)]
    made = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = {r["conv_id"]: r for r in made.select("conv_id", "valid", chat.read_turns(F.col("formatted")).alias("turns"),
                                                 chat.trained_text(F.col("segments")).alias("learnt")).collect()}
    assert [tuple(t) for t in rows[1]["turns"]] == [t[2:] for t in turns[:2]]
    assert rows[1]["learnt"] == turns[1][3] and rows[1]["valid"] and not rows[2]["valid"]


def test_pieces_decode_to_the_text_and_come_in_order_of_score():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = sentence_pieces.load_pieces(file.read())
    texts = ["", "  two  spaces\n\n", "▁ and 😀", "x" * 700 + " " * 300, "thinking aloud"]
    likeliest = [ids.tolist() for (_, ids), in model.encode_nbest(texts, 1)]
    assert [model.decode(ids) for ids in likeliest] == texts
    best = model.encode_nbest(texts, 6)[-1]
    assert [s for s, _ in best] == sorted((s for s, _ in best), reverse=True)
    assert best[0][1].tolist() == likeliest[-1] and len({tuple(ids) for _, ids in best}) == 6


def test_blocks_of_words_get_the_best_of_all_their_segmentations():
    """A made-up vocabulary and made-up words, against every way of cutting each word."""
    rng = random.Random(5)
    edges = {"".join(rng.choices("abc", k=rng.randint(2, 5))): None for _ in range(40)} | dict.fromkeys("abc")
    edges = {piece: (-rng.randint(1, 40) / 4, [number]) for number, piece in enumerate(edges)}
    trie = word_lattices.PieceTrie.of(edges | {p[:n]: edges.get(p[:n]) for p in edges for n in range(1, len(p))})
    words = ["".join(rng.choices("abc", k=rng.randint(1, 11))) for _ in range(300)] + ["abxa", "a"]
    found = dict(word_lattices.segment_words(trie, words, 4))
    assert set(found) == set(words) - {"abxa"}  # no piece for x
    for word, (best, first, *others) in found.items():
        cuts = [[0, *inner, len(word)] for n in range(len(word)) for inner in itertools.combinations(range(1, len(word)), n)]
        ways = [[edges.get(word[a:b]) for a, b in itertools.pairwise(cut)] for cut in cuts]
        scores = sorted((sum(piece[0] for piece in way) for way in ways if all(way)), reverse=True)[:4]
        got = [best, *[best - loss for loss in others[::2]]]
        assert got == pytest.approx(scores + [-math.inf] * (4 - len(scores)))
        ids = {packed for packed in (first, *others[1::2]) if packed}
        assert len(ids) == len(scores)
        assert {"".join(list(edges)[i] for i in memoryview(packed).cast("i")) for packed in ids} == {word}


def test_long_runs_without_blanks_get_their_likeliest_pieces(monkeypatch):
    """A made-up run of 600 characters scores as well as any way of putting its halves together."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = sentence_pieces.load_pieces(file.read())
    run = "".join(WORDS[i * i % 11] for i in range(140))[:600]
    (word,) = model.words_of(run)
    found = model.segmentations(word, 4)
    assert model.decode(found[0][1]) == run
    parts = [model.segmentations(word[:cut], 1)[0][0] + model.segmentations(word[cut:], 1)[0][0] for cut in range(240, 270)]
    assert found[0][0] >= max(parts) - 1e-9 and found[0][0] > min(parts)
    monkeypatch.setattr(sentence_pieces, "KEPT_LATTICE", 1000)
    monkeypatch.setattr(sentence_pieces, "HELD_ENTRIES", 10 ** 9)
    assert [score for score, _ in model.segmentations(word, 4)] == pytest.approx([score for score, _ in found])


def test_only_words_that_can_change_are_searched_for_more_than_their_best(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = sentence_pieces.load_pieces(file.read())
    texts = [" ".join(f"{word}{i}ing" for i, word in enumerate(WORDS)), "thinking aloud"]  # made-up words
    searched = []
    monkeypatch.setattr(sentence_pieces, "segment_words", lambda trie, words, count: searched.extend(words) or
                        word_lattices.segment_words(trie, words, count))
    found = model.encode_nbest(texts, 3)
    assert 0 < len(searched) <= 2 * len(texts)
    for text, best in zip(texts, found, strict=True):
        beams = [0.0]
        for word in model.words_of(text):
            beams = sorted((a + b for a in beams for b, _ in model.segmentations(word, 3)), reverse=True)[:3]
        assert [score for score, _ in best] == pytest.approx(beams)
        assert {model.decode(ids) for _, ids in best} == {text}


def test_missing_pieces_decode_to_a_missing_text(spark):
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = sentence_pieces.encode_texts(spark.createDataFrame([(1, "é ▁ 😀"), (2, "")], "doc_id long, text string"), model_file)
    docs = docs.drop("text").union(spark.createDataFrame([(3, None)], "doc_id long, pieces array<int>"))
    found = {r["doc_id"]: r["text"] for r in sentence_pieces.decode_pieces(docs, model_file).collect()}
    assert found == {1: "é ▁ 😀", 2: "", 3: None}


def test_measures_of_odd_texts(spark, docs):
    extra = spark.createDataFrame([(70, "a b c a b c\nx $\nx $\n ", "c")], DOCS)
    rows = {r["doc_id"]: r for r in quality_rules.judge_quality(docs.union(extra), [0.0] * 2 * quality_rules.BUCKETS).collect()}
    assert tuple(rows[70])[1:6] == (10, 10, 2, 1, 6)
    assert tuple(rows[4])[1:6] == (0, 0, 0, 0, 0) and rows[4]["base_failed"]


def test_url_rules_and_null_urls(spark):
    rules = [url_filter.UrlRule("net/", "block"), url_filter.UrlRule("a.net/en/", "allow")]
    urls = ["http://X.A.net/en/1?q", "https://a.net/de", "http://banet/", None, "no host"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, rules).collect()}
    assert found == {0: ("x.a.net", "/en/1", "a.net/en/", "allow"), 1: ("a.net", "/de", "net/", "block"),
                     2: ("banet", "/", None, "allow"), 3: ("", "", None, "allow"), 4: ("", "", None, "allow")}


def test_labels_of_several_branches_reach_a_branch_without_labels(spark):
    rules = [url_filter.UrlRule(f"{host}/{branch}/", verdict) for host, verdict in (("bad.com", "block"), ("good.com", "allow"))
             for branch in "abc"] + [url_filter.UrlRule("one.com/a/", "block")]
    urls = [f"http://{host}.com/{branch}/{page}" for host in ("bad", "good", "one") for branch in "abcd" for page in range(9)]
    pages = spark.createDataFrame([(url,) for url in urls], "url string")
    found = url_filter.judge_urls(pages, rules).where("rule is null").select("host", "template", "verdict").distinct().collect()
    assert {tuple(r) for r in found} == {("bad.com", "d/#", "block"), ("good.com", "d/#", "allow"), ("one.com", "b/#", "allow"),
                                         ("one.com", "c/#", "allow"), ("one.com", "d/#", "allow")}


def test_paths_are_generalised_at_every_depth(spark):
    """Made-up urls whose sixth segment varies, below blocked and allowed branches."""
    rules = [url_filter.UrlRule("deep.com/a/b/c/d/bad/", "block"), url_filter.UrlRule("deep.com/a/b/c/d/good/", "allow")]
    names = [chr(97 + i // 26) + chr(97 + i % 26) for i in range(60)]
    urls = [f"http://deep.com/a/b/c/d/{branch}/{name}/end" for branch in ("bad", "good", "other") for name in names]
    found = url_filter.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()
    assert {r["template"] for r in found} == {f"a/b/c/d/{branch}/*/end" for branch in ("bad", "good", "other")}


def test_trusted_ids_are_sampled_within_their_bound(spark, docs):
    every = docs.select("doc_id")
    weights = quality_rules.bucket_weights(docs, every)
    assert max(map(abs, weights)) < 1e-9  # trusting all documents tells nothing
    few = quality_rules.bucket_weights(docs, every, trusted_docs=2)
    chosen = every.orderBy(F.xxhash64("doc_id")).limit(2)
    assert few == quality_rules.bucket_weights(docs, chosen) != weights


def test_short_words_tell_toxic_texts():
    # made-up texts with a made-up insult
    toxic, ordinary = ([f"w{i} {word} v{i}".encode() for i in range(40)] for word in ("grub", "tree"))
    assert b" grub " in toxicity.class_pieces(toxic, ordinary)[0]
    model = toxicity.fit_toxicity([(text, 1) for text in toxic] + [(text, 0) for text in ordinary])
    assert toxicity.toxicity_of(model, b"what a grub") > 0.5 > toxicity.toxicity_of(model, b"what a tree")


def test_every_document_gets_its_likeliest_segmentations(spark):
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["thinking aloud, again and again", "▁ é", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["segmentations"] for r in sentence_pieces.encode_texts_nbest(docs, model_file, 5).collect()}
    with open(model_file, "rb") as file:
        model = sentence_pieces.load_pieces(file.read())
    for i, text in enumerate(texts):
        assert {model.decode(s["pieces"]) for s in found[i]} == {text or ""}
    options = [model.segmentations(word, 5) for word in model.words_of(texts[0])]
    scores = sorted((sum(score for score, _ in chosen) for chosen in itertools.product(*options)), reverse=True)
    assert [s["score"] for s in found[0]] == pytest.approx(scores[:5])
    assert len({tuple(s["pieces"]) for s in found[0]}) == 5 and len(found[2]) == len(found[3]) == 1
