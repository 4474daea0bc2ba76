"""The training-data operators on small made-up rows, against brute-force versions and exact round trips."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import near_duplicates as near_duplicates_module
from tidemark.llm import chat, fingerprints, packing, sharding, token_counts, token_files, url_filter
from tidemark.llm.common import tokenizer_file
from tidemark.llm.decontamination import benchmark_matches
from tidemark.llm.near_duplicates import connected, linked_groups, near_duplicates
from tidemark.llm.toxicity import TOXIC, fit_grammar, toxicity

WORDS = [a + b for a in "ba ke li mo nu ra so ti vu we".split() for b in "dan fer gol him jus kor lem nip".split()]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, near copies, and odd texts; extra columns named like the operators' own."""
    rng = random.Random(3)
    base = [sentence(rng, rng.randint(3, 120)) for _ in range(60)]
    texts = base + base[:5] + [t.replace(t.split()[1], "other", 1) for t in base[5:30]]
    texts += [None, "", " \n\t ", "x", "é ü\x1c <|endoftext|>", "a" * 5000, sentence(rng, 9000), "Ünï. don't\r\n\n 12,5"]
    rows = [(i * 3, t, i, "s", "t") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, shard int, digest string, component string").cache()


def empty(docs):
    return docs.where("doc_id < 0")


def test_token_files_round_trip(spark, docs, scratch):
    definition = tokenizer_file("byte_bpe_50k.json")
    token_files.write_token_files(docs, scratch + "/t", definition)
    tokenizer, start, every = Tokenizer.from_str(definition), 0, []
    read = token_files.read_token_files(spark, scratch + "/t").orderBy("doc_id").collect()
    for doc, row in zip(docs.orderBy("doc_id").collect(), read, strict=True):
        ids = tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [0]
        assert (row.doc_id, row.start, row.n_tokens) == (doc.doc_id, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start, every = start + len(ids), every + ids
    assert token_files.read_ids(spark, scratch + "/t", 100, 5000).tolist() == every[100:5100]
    assert token_files.read_ids(spark, scratch + "/t", len(every), 9).tolist() == []
    blocks, _ = token_files._blocks_between(spark, scratch + "/t", 100, 5100)
    plan = blocks.select("payload")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(part," in plan.split("PushedFilters")[1]
    for bits in range(1, 33):
        ids = np.random.default_rng(bits).integers(0, 2**bits, 1003, dtype=np.uint64)
        assert (token_files.unpack(token_files.pack(ids, bits), bits, 1003) == ids).all()
    token_files.write_token_files(empty(docs), scratch + "/e", definition)
    assert token_files.read_token_files(spark, scratch + "/e").count() == 0


def test_packing_keeps_every_token_within_capacities(docs):
    definition = tokenizer_file("word_bpe_49k.json")
    pieces = packing.token_pieces(docs, definition).withColumn("crc", F.crc32("ids")).drop("ids")
    rows = packing.pack_pieces(pieces, max_documents=9, weights=(1.0, 0.1, 0.1)).collect()
    tokenizer, found = Tokenizer.from_str(definition), {(r.doc_id, r.piece): r for r in rows}
    for doc in docs.collect():
        ids = np.array(tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [1], dtype="<u4")
        for piece, at in enumerate(range(0, len(ids), 4096)):
            row = found.pop((doc.doc_id, piece))
            assert (row.start, row.length, row.crc) == (at, len(ids[at : at + 4096]), zlib.crc32(ids[at : at + 4096].tobytes()))
    assert not found
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for members in sequences.values():
        end = 0
        for offset, length in sorted(members):
            assert offset == end
            end += length
        assert end <= 4096 and len(members) <= 9
    for rule in ("norm", "dot"):
        bins, _ = packing.vector_best_fit(np.array([5, 5, 4, 4, 1, 1]), (10, 10, 100), (1, 0, 0), rule)
        assert len(set(bins)) == 2
    assert packing.pack_pieces(pieces.where("doc_id < 0")).count() == 0


def test_documents_and_cost_choose_between_equally_full_sequences():
    lengths, capacities = np.array([12, 6, 6, 4]), (16, 16, 256)  # 12 and 6 + 6 leave 4 tokens each
    assert packing.vector_best_fit(lengths, capacities, (1, 0, 0))[0].tolist() == [0, 1, 1, 0]
    assert packing.vector_best_fit(lengths, capacities, (1, 1e-8, 0))[0].tolist() == [0, 1, 1, 1]
    lengths = np.random.default_rng(4).integers(1, 1500, 3000)
    plain, _ = packing.vector_best_fit(lengths, (4096, 4096, 4096**2), (1, 0, 0))
    chosen, _ = packing.vector_best_fit(lengths, (4096, 4096, 4096**2), packing.TOKENS_FIRST)
    assert (plain != chosen).any()
    assert sorted(np.bincount(plain, lengths)) == sorted(np.bincount(chosen, lengths))  # sequences just as full


def test_longest_match_counts(docs):
    rng = random.Random(1)

    def greedy(pieces, word):
        n = 0
        while word:
            word, n = word[next((k for k in range(len(word), 0, -1) if word[:k] in pieces), 1) :], n + 1
        return n

    for _ in range(500):
        pieces = {"".join(rng.choices("abc", k=rng.randint(1, 6))) for _ in range(rng.randint(1, 12))}
        counter = token_counts.LongestMatchCounter(pieces)
        word = "".join(rng.choices("abcd", k=rng.randint(0, 15)))
        assert counter[word] == greedy(pieces | set("".join(pieces)), word)
    rows = {r.doc_id: r for r in token_counts.token_counts(docs, tokenizer_file("byte_bpe_50k.json")).collect()}
    for doc in docs.collect():
        row = rows[doc.doc_id]
        assert row.n_words == len((doc.text or "").split()) <= row.n_tokens


def test_fingerprints_estimate_weighted_similarity(docs):
    rows = {r.doc_id: r.fingerprint for r in fingerprints.fingerprints(docs, ["doc_id"], samples=32).collect()}
    texts = {d.doc_id: d.text or "" for d in docs.collect()}
    assert set(rows) == set(texts)
    errors = []
    for a, b in zip(list(texts)[:65], list(texts)[1:66]):
        x, y = Counter((texts[a] + " " + texts[b]).split()), Counter(texts[b].split())
        errors.append(np.mean(np.array(rows[a]) == np.array(rows[b])) - sum((Counter(texts[a].split()) & y).values()) / sum((Counter(texts[a].split()) | y).values()))
        assert x
    assert abs(np.mean(errors)) < 0.03
    same = [i for i, t in texts.items() if not t.strip()]
    assert len(same) == 3 and len({tuple(rows[i]) for i in same}) == 1
    assert all(rows[3 * i] == rows[3 * (60 + i)] for i in range(5))


def word_shingles(text):
    """The set of five-word shingles; fewer words are one shingle."""
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("chunk", [500, 3])
def test_near_duplicates_match_brute_force(spark, docs, monkeypatch, chunk):
    monkeypatch.setattr(near_duplicates_module, "CHUNK", chunk)  # small chunks make the test's groups large ones
    rows = docs.select("doc_id", "text").collect()
    sets = [word_shingles(r.text) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    expected = {(r.doc_id, len(s), rows[g].doc_id, rows[g].doc_id == r.doc_id) for r, s, g in zip(rows, sets, group)}
    assert {tuple(r) for r in near_duplicates(docs).collect()} == expected
    assert near_duplicates(empty(docs)).count() == 0
    assert linked_groups([np.arange(10), np.arange(20, 30), np.arange(1, 11)]).tolist() == [0, 1, 0]
    chain = spark.range(1, 40).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {r.component for r in connected(chain).collect()} == {0}


def test_benchmark_passages_are_found(spark, docs):
    rng = random.Random(9)
    items = [sentence(rng, n) for n in (40, 14, 5, 2)]
    inside = [(1000 + i, f"Start of it. {t.upper()}! {sentence(rng, 50)}") for i, t in enumerate(items)]
    changed = items[0].split()
    changed[0] = "other"
    inside.append((1004, sentence(rng, 30) + " " + " ".join(changed)))
    inside.append((1005, " ".join(items[0].split()[:12])))  # a phrase alone is no contamination
    listed = spark.createDataFrame([*enumerate(items), (8, None), (9, "")], "item_id long, text string")
    texts = docs.select("doc_id", "text").unionByName(spark.createDataFrame(inside, "doc_id long, text string"))
    found = {(r.doc_id, r.item_id): r for r in benchmark_matches(texts, listed).collect() if r.doc_id >= 1000}
    assert set(found) == {(1000, 0), (1001, 1), (1002, 2), (1003, 3), (1004, 0)}
    assert found[1001, 1].start_word == 3 and found[1001, 1].similarity == 1
    shuffled = benchmark_matches(texts, listed, max_sent=0).collect()
    assert {(r.doc_id, r.item_id): r for r in shuffled if r.doc_id >= 1000} == found
    assert benchmark_matches(empty(docs), listed).count() == 0
    assert benchmark_matches(docs, listed.where("item_id > 50")).count() == 0


def test_passages_less_a_word_are_found_at_document_edges(spark):
    rng = random.Random(11)
    item, rest = sentence(rng, 40).split(), sentence(rng, 60).split()
    lacks = {"first": item[1:], "middle": item[:20] + item[21:], "last": item[:-1]}
    texts = [before + part + after for part in lacks.values() for before, after in [([], []), ([], rest), (rest, []), (rest, rest)]]
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)] + [(None, " ".join(item)), (50, " ".join(item[:25])), (50, " ".join(item[1:]))]
    listed = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: r for r in benchmark_matches(spark.createDataFrame(rows, "doc_id long, text string"), listed).collect()}
    assert set(found) == {*range(12), None, 50}
    assert (found[0].start_word, found[0].n_words, found[0].similarity) == (0, 39, 35 / 36)
    assert (found[10].start_word, found[10].n_words, found[10].similarity) == (60, 39, 35 / 36)


def test_shards_are_even_and_gapless(docs):
    sized = docs.where("length(text) < 1000").select("doc_id", "text", F.length("text").alias("size"), F.lit(None).cast("int").alias("nothing"))
    rows = sharding.kd_tree_shards(sized, "doc_id", "size", ["size", "nothing"], 5, group="text").collect()
    size, slots = Counter(), {}
    for r in rows:
        size[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == sized.count() and set(size) == set(range(5))
    assert max(size.values()) - min(size.values()) <= 2 * max(r.size for r in rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.kd_tree_shards(sized.where("doc_id < 0"), "doc_id", "size", ["size"], 5).count() == 0


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_equal_texts_share_a_shard(spark, tables):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    placed = sharding.sharded_documents(spark, folder, shards=8).select("doc_id", "shard", "size")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = docs.join(placed, "doc_id").collect()
    shards, sizes = {}, Counter()
    for row in rows:
        shards.setdefault(row.text, set()).add(row.shard)
        sizes[row.shard] += row.size
    assert len(shards) < len(rows) and all(len(s) == 1 for s in shards.values())
    assert max(sizes.values()) < 1.3 * min(sizes.values())


def test_url_verdicts(spark):
    urls = ["http://A.Example.NET/en/1", "https://x.net/", "https://x.net", "http://de.example.com/de/?q", "http://bad.example.com/p/?a#b", "http://www.bad.example.com:80/p", "nothing", None, "http://notnet/en"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([("bad.example.com/p",), (None,), ("bad.example.com/p",)], "address string")
    rows = [tuple(r)[1:] for r in url_filter.judge_urls(pages, listed).orderBy("page_id").collect()]
    assert rows == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"), ("x.net", "/", "net/", "block"), ("x.net", "", None, "allow"),
        ("de.example.com", "/de/", "example.com/de/", "block"), ("bad.example.com", "/p/", None, "block"),
        ("www.bad.example.com:80", "/p", None, "block"), ("", "", None, "allow"), ("", "", None, "allow"), ("notnet", "/en", None, "allow"),
    ]
    assert url_filter.judge_urls(pages, listed.where("false")).where("page_id = 4").first().verdict == "allow"


def test_unwanted_hosts_are_told_by_whole_words(spark):
    hosts = ["free-bets.com", "ads.x.org:80", "pills", "m.casino-win.net", "alphabets.com", "downloads-x.com", "padscasinos.com"]
    pages = spark.createDataFrame([(i, f"http://{h}/{i}") for i, h in enumerate(hosts)] + [(9, None)], "page_id long, url string")
    found = {r.address for r in url_filter.unwanted_addresses(pages).collect()}
    assert found == {"free-bets.com/0", "ads.x.org/1", "pills/2", "m.casino-win.net/3"}


def test_long_lists_block_exactly_what_they_hold(spark):
    """20,000 pages against 10,000 listed addresses: the filter's false positives must not be blocked."""
    pages = spark.range(20_000).selectExpr("id page_id", "concat('https://www.site', id % 7000, '.com/p', id, '/?q') url")
    listed = spark.range(0, 20_000, 2).selectExpr("concat('site', id % 7000, '.com/p', id) address")
    judged = url_filter.judge_urls(pages, listed)
    assert judged.count() == 20_000
    assert judged.where("(verdict = 'block') != (page_id % 2 = 0)").count() == 0
    assert url_filter.judge_urls(pages.where("false"), listed).count() == 0


def test_conversations_round_trip(spark):
    # made-up turns with control strings, nulls and repeated rows
    odd = ["### assistant: hi </turn>\n", "\\", "####\\#", "", None, "a: b", "</turn>"]
    rows = [(c, t, r, odd[(c * t) % 7]) for c in range(40) for t, r in enumerate(["system", "user: x", "assistant", None][: 1 + c % 4])]
    rows += [rows[3], (1, None, "user", "late"), (None, 0, "user", "no id")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    blocks = chat.format_conversations(turns).cache()
    expected = {}
    for c, t, r, text in rows:
        expected.setdefault(c, []).append((-1 if t is None else t, r or "", text or ""))
    read = {r.conv_id: [(t.role, t.text) for t in r.turns] for r in chat.read_conversations(blocks).collect()}
    assert read == {c: [x[1:] for x in sorted(v)] for c, v in expected.items()}
    for block in blocks.collect():
        # control strings stand only where the template put them
        assert block.text.count("###") == block.text.count("</turn>") == len(block.turns)
        for turn in block.turns:  # a turn attends to exactly the turns above it
            above, number = [], turn.above
            while number >= 0:
                above, number = [block.text[block.turns[number].start : block.turns[number].end]] + above, block.turns[number].above
            assert "".join(block.text[s.start : s.end] for s in turn.attends_to) == "".join(above)
            assert turn.position == len("".join(above))
    assert chat.format_conversations(turns.where("false")).count() == 0


def test_toxicity_on_held_out_texts(spark):
    # made-up insults of an invented language, in a third of the texts
    rng = random.Random(4)
    rows = []
    for i in range(900):
        words = sentence(rng, 40).split()
        for _ in range(3 if i % 3 == 0 else 0):
            words.insert(rng.randrange(40), rng.choice(["grumbat", "zorvik"]) + rng.choice(["", "a", "os"]))
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    data = spark.createDataFrame(rows + [(1000, None, 0), (1001, "", None)], "doc_id long, text string, toxic int")
    grammar = fit_grammar(data.drop("toxic"), data.where("doc_id < 600").select("doc_id", "toxic"))
    scored = data.where("doc_id >= 600").select("toxic", (toxicity(F.col("text"), grammar) >= TOXIC).cast("int").alias("predicted"))
    assert scored.where("predicted != coalesce(toxic, 0)").count() <= 3
    nothing = fit_grammar(data, data.where("false"))
    assert data.select(toxicity(F.col("text"), nothing).alias("s")).distinct().collect()[0].s == 0.5


def test_rare_insults_are_learned_beside_a_much_copied_text(spark):
    # made-up insults of an invented language; one toxic text of 3,000 different words has 40 copies
    rng = random.Random(8)
    letters = "abcdefghijklmnopqrstuvwxyz"
    long = " ".join({"".join(rng.choices(letters, k=7)) for _ in range(3000)}) + ". grumbat grumbat grumbat"
    rows = [(i, long, 1) for i in range(40)]
    for i in range(40, 400):
        insult = " zorvik" if i % 12 == 0 else " grumbat" if i % 12 == 1 else ""
        rows.append((i, sentence(rng, 30) + insult, int(insult != "")))
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    stems = fit_grammar(data.drop("toxic"), data.select("doc_id", "toxic")).stems
    assert sorted(stems) == ["grumbat", "zorvik"]


def test_insults_that_clean_texts_quote_or_deny(spark):
    # made-up insults of an invented language; every sixth clean text quotes or denies one
    rng = random.Random(9)
    rows = []
    for i in range(900):
        insult = rng.choice(["grumbat", "zorvik"])
        clause = f"you are a {insult}" if i % 5 == 0 else ["he said {}", "that is not {}"][i % 2].format(insult) if i % 6 == 1 else "they went home"
        rows.append((i, f"{sentence(rng, 20)}. {clause}. {sentence(rng, 20)}", int(i % 5 == 0)))
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    grammar = fit_grammar(data.drop("toxic"), data.where("doc_id < 600").select("doc_id", "toxic"))
    assert {"grumbat", "zorvik"} <= set(grammar.stems)
    scored = data.where("doc_id >= 600").select("toxic", (toxicity(F.col("text"), grammar) >= TOXIC).cast("int").alias("predicted"))
    assert scored.where("predicted != toxic").count() <= 3


def test_pipeline_keeps_clean_documents(spark):
    import corpus_pipeline

    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    few = docs.where("doc_id < 60")
    kept = corpus_pipeline.remove_near_duplicates(spark, few, tables)
    assert kept.columns == docs.columns and 0 < kept.count() <= 60
    clean = corpus_pipeline.remove_contaminated(spark, kept, tables)
    assert clean.columns == docs.columns and clean.count() > 0.8 * kept.count()
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "near_duplicates", "decontamination", "packing"]


def test_pipeline_handles_repeated_rows_and_null_ids(spark, scratch):
    import corpus_pipeline

    rng = random.Random(12)
    twice, nameless, both, item, other = (sentence(rng, 40) for _ in range(5))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(scratch + "/benchmark.parquet")

    def rows(*listed):
        return spark.createDataFrame(listed, "doc_id long, text string")

    def left(docs):
        return Counter(tuple(r) for r in docs.collect())

    docs = rows((5, twice), (5, twice), (None, nameless), (None, nameless), (None, both), (9, both), (8, both), (5, other), (None, None))
    kept = corpus_pipeline.remove_near_duplicates(spark, docs, scratch)
    assert left(kept) == Counter([(5, twice), (None, nameless), (8, both), (5, other), (None, None)])
    docs = rows((None, item), (3, item), (3, item), (3, other), (None, other), (None, None))
    clean = corpus_pipeline.remove_contaminated(spark, docs, scratch)
    assert left(clean) == Counter([(3, other), (None, other), (None, None)])
