"""Corpus operations against brute force and exact round trips, on small rows made up for the tests."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airshed.llm import (
    exact_dedup, packing, relative_parsing, repeated_windows, secret_scan, suffix_dedup, toxicity, url_rules, vector_links,
    weighted_minhash, word_encoding,
)
from airshed.llm.components import connected_components
from airshed.llm.corpus import small_table, texts

SYLLABLES = ["ka", "lo", "mi", "ne", "ru", "sta", "ver", "zo", "pé", "ü"]


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Ids with prose, copies, near copies, shared passages, odd texts and one very long text."""
    rng = random.Random(4)
    base = [prose(rng, n) for n in (60, 120, 200, 90)]
    passage = prose(rng, 40)
    near = base[2].split()
    near[100] = "changed"
    made = [*base, base[1], base[1], " ".join(near), f"{prose(rng, 30)} {passage} {prose(rng, 30)}",
            f"{passage} {prose(rng, 50)}", None, "", "", "word", " \t\n", "tie tie tie " * 30, prose(rng, 9000)]
    return list(enumerate(made, start=10))


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The rows with further columns whose names the operations use themselves."""
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    return frame.withColumn("id", F.lit("x")).withColumn("spans", F.lit(1)).withColumn("keep_id", F.lit(None).cast("int"))


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def removed_by_brute_force(rows, units, window):
    """Which units of each document lie in a window that a document with a smaller id holds."""
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        parts = units(text or "")
        starts = [tuple(parts[i:i + window]) for i in range(len(parts) - window + 1)]
        removed = np.zeros(len(parts), dtype=bool)
        for i, key in enumerate(starts):
            if key in seen:
                removed[i:i + window] = True
        seen.update(starts)
        result[doc_id] = removed
    return result


def test_repeated_bytes(docs, rows, empty):
    expected = removed_by_brute_force(rows, lambda t: t.encode(), suffix_dedup.WINDOW_BYTES)
    for row in suffix_dedup.without_repeated_bytes(texts(docs)).collect():
        data = np.frombuffer((dict(rows)[row["id"]] or "").encode(), dtype=np.uint8)
        assert (row["n_bytes"], bytes(row["kept"])) == (len(data), data[~expected[row["id"]]].tobytes())
    assert suffix_dedup.without_repeated_bytes(texts(empty)).count() == 0


def test_repeated_words(docs, rows, empty):
    split = re.compile(r"[^\x20\x09-\x0D]+").findall
    expected = removed_by_brute_force(rows, split, relative_parsing.WINDOW_WORDS)
    for row in relative_parsing.without_repeated_words(texts(docs)).collect():
        kept = [w for w, gone in zip(split(dict(rows)[row["id"]] or ""), expected[row["id"]]) if not gone]
        assert row["kept"] == " ".join(kept)
    assert relative_parsing.without_repeated_words(texts(empty)).count() == 0


def test_rows_that_share_an_id_are_judged_by_their_own_text(spark):
    rng = random.Random(9)
    passage, other = prose(rng, 20), prose(rng, 20)
    made = [(1, passage), (2, f"{other} {passage}"), (2, passage), (2, "short"), (2, other), (None, passage), (3, other)]
    found = relative_parsing.without_repeated_words(spark.createDataFrame(made, "id long, text string")).collect()
    wanted = [(1, passage), (2, other), (2, ""), (2, "short"), (2, other), (None, passage), (3, "")]
    assert sorted(map(str, ((r["id"], r["kept"]) for r in found))) == sorted(map(str, wanted))


@pytest.mark.parametrize("module, units, split", [
    (suffix_dedup, suffix_dedup.BYTES, str.encode), (relative_parsing, relative_parsing.WORDS, str.split)])
def test_a_common_phrase_is_compared_in_bounded_parts(spark, monkeypatch, module, units, split):
    monkeypatch.setattr(repeated_windows, "TOGETHER", 20)
    rng, method = random.Random(12), module.covered_windows
    phrase = prose(rng, 9)
    made = [(i, f"{prose(rng, 12)} {phrase} {prose(rng, 12)}") for i in range(200)]
    made += [(200 + i, f"{prose(rng, 5)} {made[i][1][20:-20]} {prose(rng, 5)}") for i in range(0, 200, 7)]

    def bounded(groups):
        assert max(map(len, groups), default=0) <= 60
        return method(groups)

    expected = removed_by_brute_force(made, split, units.window)
    found = repeated_windows.repeated_spans(spark.createDataFrame(made, "id long, text string"), units, bounded).collect()
    assert len(found) == len(made)
    for row in found:
        assert (repeated_windows.removed_units(len(expected[row["id"]]), row["spans"]) == expected[row["id"]]).all()


def test_contexts_of_a_common_phrase_are_sorted_as_small_texts(monkeypatch):
    rng, method, largest = random.Random(4), suffix_dedup.sorted_suffixes, []
    letters = lambda n: bytes(rng.choices(range(97, 123), k=n))
    phrase, contexts = letters(24), []
    for i in range(400):  # random letters around one phrase; every third context repeats what an earlier one has before it
        left = contexts[rng.randrange(i)].content[:26] if i % 3 == 2 else letters(26)
        contexts.append(repeated_windows.Context(left + phrase + letters(26), i, 27))

    def measured(symbols, text):
        largest.append(int(np.bincount(text).max()))
        return method(symbols, text)

    monkeypatch.setattr(suffix_dedup, "sorted_suffixes", measured)
    found, seen = suffix_dedup.covered_windows([contexts])[0], set()
    for context, windows in zip(contexts, found):
        held = [context.content[i:i + 50] for i in range(27)]
        assert windows.tolist() == [w in seen for w in held]
        seen.update(held)
    assert max(largest) < sum(len(c.content) for c in contexts) / 10


def test_groups_are_never_parted(monkeypatch):
    monkeypatch.setattr(repeated_windows, "TOGETHER", 4)
    keys = pd.DataFrame({"key": np.repeat([1, 2, 3, 4, 5], [1, 6, 2, 2, 7])})
    frames = list(repeated_windows.whole_groups((keys.iloc[i:i + 3] for i in range(0, len(keys), 3)), "key"))
    assert pd.concat(frames)["key"].tolist() == keys["key"].tolist() and len(frames) > 1
    assert sum(f["key"].nunique() for f in frames) == 5


def test_suffixes_are_sorted():
    rng = np.random.default_rng(0)
    for _ in range(200):
        strings = [[*rng.integers(1, rng.integers(2, 5), rng.integers(0, 15)).tolist(), 0] for _ in range(6)]
        symbols, text = np.concatenate(strings), np.repeat([0, 0, 1, 2, 2, 2], [len(s) for s in strings])
        suffix = lambda i: (text[i], symbols[i:i + int(np.argmin(symbols[i:])) + 1].tolist())
        found = [suffix(i) for i in suffix_dedup.sorted_suffixes(symbols, text)]
        assert found == sorted(found) and len(found) == len(symbols)


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.length(text).cast("string")])
def test_exact_copies_also_with_colliding_digests(docs, rows, digest):
    groups = pd.DataFrame(rows, columns=["id", "text"]).fillna({"text": ""}).groupby("text")["id"]
    expected = {i: (ids.max(), len(ids)) for _, ids in groups for i in ids}
    found = exact_dedup.find_copies(texts(docs), digest).collect()
    assert {r["id"]: (r["keep_id"], r["group_size"]) for r in found} == expected and len(found) == len(rows)


def test_exact_copies_continue_after_a_stop(spark, workdir):
    schema = exact_dedup.FINGERPRINTS
    for day, ids in enumerate([[1, 5], [3, 9]]):
        spark.createDataFrame([(i, "same", "") for i in ids], schema).write.mode("append").parquet(f"{workdir}/in")
        stream = spark.readStream.schema(schema).parquet(f"{workdir}/in")
        exact_dedup.start_seen_stream(stream, f"{workdir}/seen", f"{workdir}/state").awaitTermination()
        row = exact_dedup.read_seen(spark, f"{workdir}/seen").first()
        assert (row["keep"]["id"], row["n"]) == [(5, 2), (9, 4)][day]


def test_near_copies(docs, rows, empty):
    classes = {r["id"]: r["class_id"] for r in weighted_minhash.near_copies(texts(docs)).collect()}
    assert classes == {i: {14: 11, 15: 11, 16: 12}.get(i, i) for i, _ in rows}
    assert weighted_minhash.near_copies(texts(empty)).count() == 0


def test_near_copies_are_joined_over_a_chain(spark):
    # Each of the first forty is like the middle one, which is like the last; the last is like none of the forty.
    rng = random.Random(3)
    middle = prose(rng, 400).split()
    first = [" ".join([*middle[:i], *prose(rng, 20).split(), *middle[i + 20:]]) for i in range(0, 360, 9)]
    last = " ".join([*middle[:-20], *prose(rng, 20).split()])
    made = list(enumerate([*first, " ".join(middle), last]))
    found = weighted_minhash.near_copies(spark.createDataFrame(made, "id long, text string")).collect()
    assert {r["id"]: r["class_id"] for r in found} == {i: 0 for i, _ in made}


def test_near_copies_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(8)
    made = []
    for _ in range(25):  # copies of an original that are more like it than like each other, and unrelated texts
        original = prose(rng, 300).split()
        made.append(" ".join(original))
        for _ in range(rng.randint(0, 8)):
            at, n = rng.randrange(250), rng.randint(1, 60)
            made.append(" ".join([*original[:at], *prose(rng, n).split(), *original[at + n:]]))
    rng.shuffle(made)
    frame = spark.createDataFrame(list(enumerate(made)), "id long, text string")
    weights, hashes = weighted_minhash.word_weights(frame), weighted_minhash.WordHashes()
    sets = [weighted_minhash.shingles(hashes.of(text), weights) for text in made]
    expected = list(range(len(made)))
    for a in range(len(made)):
        for b in range(a):
            if expected[a] != expected[b] and weighted_minhash.weighted_jaccard(sets[a], sets[b]) >= 0.8:
                low, high = sorted((expected[a], expected[b]))
                expected = [low if c == high else c for c in expected]
    found = {r["id"]: r["class_id"] for r in weighted_minhash.near_copies(frame).collect()}
    joined = len(made) - len(set(expected))
    assert joined > 30 and len(made) - len(set(found.values())) >= 0.95 * joined
    assert all(expected[i] == expected[c] for i, c in found.items())


def test_near_copies_of_other_members_than_the_typical_one_are_found(spark):
    # Texts share most of a long template and are not near copies for that; every second one has a near copy.
    rng = random.Random(12)
    template = prose(rng, 300).split()
    made = []
    for i in range(120):
        own = [*template[:110], *prose(rng, 50).split(), *template[160:]]
        made.append(" ".join(own))
        if i % 2:
            at = rng.randrange(160, 280)
            made.append(" ".join([*own[:at], *prose(rng, 12).split(), *own[at + 12:]]))
    frame = spark.createDataFrame(list(enumerate(made)), "id long, text string")
    weights, hashes = weighted_minhash.word_weights(frame), weighted_minhash.WordHashes()
    sets = [weighted_minhash.shingles(hashes.of(text), weights) for text in made]
    sums = np.stack([np.frombuffer(weighted_minhash.weight_sums(*s), dtype=np.float32) for s in sets])
    links = []
    for a in range(len(made)):
        bounds = weighted_minhash.similarity_bounds(sums[a:a + 1], sums[:a])
        for b in range(a):
            alike = weighted_minhash.weighted_jaccard(sets[a], sets[b])
            assert alike <= bounds[b] + 0.001
            if alike >= 0.8:
                links.append((a, b))
    found = {r["id"]: r["class_id"] for r in weighted_minhash.near_copies(frame).collect()}
    assert len(links) >= 60 and len(set(found.values())) > 50
    assert [(a, b) for a, b in links if found[a] != found[b]] == []


def test_a_large_group_of_similar_texts_needs_no_row_for_each_pair(spark, monkeypatch):
    # All texts share a template, which is not enough for near copies; every tenth has one that is like it alone.
    rng = random.Random(21)
    template = prose(rng, 300).split()
    made = [[*template[:100], *prose(rng, 36).split(), *template[136:]] for _ in range(120)]
    made += [[*text[:200], *prose(rng, 4).split(), *text[204:]] for text in made[::10]]
    frame = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(made)], "id long, text string")
    expected = {i: 10 * (i - 120) if i >= 120 else i for i in range(len(made))}
    written = []

    def counted(df, name, stored=weighted_minhash.stored):
        table = stored(df, name)
        written.append(table.count())
        return table

    monkeypatch.setattr(weighted_minhash, "stored", counted)
    monkeypatch.setattr(weighted_minhash, "TOGETHER", 40)  # the group is compared in several parts
    assert {r["id"]: r["class_id"] for r in weighted_minhash.near_copies(frame).collect()} == expected
    assert written[-1] < len(made)


def test_stages_judge_repeated_ids_by_their_text(spark):
    long = prose(random.Random(1), 100)
    rows = [(1, "same", 1), (2, "same", 2), (1, "unique", 3), (3, None, 4), (3, None, 5), (None, "same", 6), (5, long, 7), (6, long + " more", 8), (5, "other", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest int").withColumn("key", F.lit("x")).withColumn("id", F.lit(0))
    exact = exact_dedup.keep_one_of_each(docs)
    assert exact.columns == docs.columns
    assert sorted(r["digest"] for r in exact.collect() if r["digest"] not in (4, 5)) == [2, 3, 6, 7, 8, 9]
    assert exact.where("doc_id = 3").count() == 1
    near = weighted_minhash.keep_one_of_each_class(docs)
    assert near.columns == docs.columns and sorted(r["digest"] for r in near.collect()) == [1, 3, 4, 5, 6, 7, 9]


def test_encoding_and_decoding_equal_the_tokenizer(docs, rows, spark):
    definition = word_encoding.tokenizer_json()
    tokenizer = Tokenizer.from_str(definition)
    odd = ["End., it's <|endoftext|>a", "ΑΣ İx ﬁ é a\x1cb c", "don't!!! 123,45 x.", "日本 語。", "A.<|startoftext|>."]
    frame = texts(docs).unionByName(spark.createDataFrame(list(enumerate(odd)), "id long, text string"))
    wanted = {**dict(rows), **dict(enumerate(odd))}
    for row in word_encoding.encode_texts(frame, definition).collect():
        ids = tokenizer.encode(wanted[row["id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], dtype="<u4").tolist() == ids
        assert row["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)


def test_words_of_odd_characters_are_encoded_as_by_the_tokenizer():
    definition = word_encoding.tokenizer_json()
    tokenizer, encoder = Tokenizer.from_str(definition), word_encoding.WordEncoder(definition, room=50)
    parts = [*"abZÀÖ×ßéÿµªñİıſΣσς'`<|>&.,-_\x1c\x1f\x85\xa0 \t\n\u200b\u0301ＡŠ日1²½", "'s", "'RE", "<|endoftext|>"]
    pick = random.Random(5)
    for _ in range(5000):
        text = "".join(pick.choices(parts, k=pick.randint(0, 9)))
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == np.array(ids, dtype="<u4").tobytes(), repr(text)


def test_packing_places_every_token_once(docs, rows, empty):
    definition = word_encoding.tokenizer_json()
    encoder = word_encoding.WordEncoder(definition)
    packed = packing.pack_documents(texts(docs), definition).toPandas()
    for doc_id, pieces in packed.sort_values("start").groupby("doc_id"):
        ids = encoder.encode(dict(rows)[doc_id] or "") + b"\1\0\0\0"
        assert pieces["start"].tolist() == (pieces["length"].cumsum() - pieces["length"]).tolist()
        assert pieces["length"].sum() == len(ids) // 4 == pieces["doc_tokens"].iloc[0]
        assert pieces["ids_crc32"].tolist() == [zlib.crc32(ids[4 * a:4 * (a + n)]) for a, n in zip(pieces["start"], pieces["length"])]
    for _, pieces in packed.sort_values("offset").groupby("sequence_id"):
        assert pieces["offset"].tolist() == (pieces["length"].cumsum() - pieces["length"]).tolist()
        assert pieces["length"].sum() <= packing.SEQUENCE_TOKENS
    assert set(packed["doc_id"]) == {i for i, _ in rows} and packing.pack_documents(texts(empty), definition).count() == 0


@pytest.mark.parametrize("lengths", [[17], [20], range(5, 61), [63, 64, 2048]])
def test_short_pieces_fill_sequences(spark, lengths):
    pick = random.Random(6)
    rows = [(i, 0, pick.choice(lengths), i, 0) for i in range(20_000)]
    packed = packing.pack_pieces(spark.createDataFrame(rows, packing.PIECES)).toPandas()
    assert sorted(packed["doc_id"]) == list(range(20_000))
    ordered = packed.sort_values(["sequence_id", "offset"])
    begins = ordered.groupby("sequence_id")["length"].cumsum() - ordered["length"]
    assert (begins == ordered["offset"]).all() and (ordered["offset"] + ordered["length"]).max() <= 2048
    assert packed["length"].sum() > 0.96 * 2048 * packed["sequence_id"].nunique()


def test_patterns_waste_little():
    counts = np.random.default_rng(1).integers(50, 150, 128)
    used = packing.pattern_usage(np.arange(1, 129), counts, 128)
    assert (sum(n * pattern for pattern, n in used) == counts).all()
    assert sum(n for _, n in used) * 128 <= 1.02 * (counts * np.arange(1, 129)).sum()


def test_secrets(spark):
    # Invented credentials in a form that scanners look for.
    made = ['é😀 password = "hunter22" x', "API_KEY:abc token=short1 token:x", "AKIA" + "Q" * 16 + " AKIAQ", "f" * 24 + "g" + "e" * 23, None, "", "clean"]
    found = secret_scan.find_secrets(texts(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")))
    spans = {r["id"]: [(s["kind"], s["start"], s["stop"]) for s in r["spans"]] for r in found.collect()}
    assert spans == {0: [("assign", 3, 23)], 1: [("assign", 12, 24)], 2: [("access", 0, 20)], 3: [("hex", 0, 24)], 4: [], 5: [], 6: []}
    masked = secret_scan.mask_secrets(spark.createDataFrame([(1, made[0], 0)], "doc_id long, text string, n_chars long")).first()
    assert tuple(masked) == (1, 'é😀 [SECRET]" x', 14)


def test_url_rules(spark):
    urls = {"HTTP://A.Org/x?q": "allow", "https://example.org/es/1": "block", "http://badexample.com/de/": "block", "http://x.net/.org/": "allow",
            "http://com/fr/": "allow", "ftp://big-casino.net/": "block", "no scheme": "allow", None: "allow", "http://x.net/setup.exe": "block"}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    judged = {r["page_id"]: r for r in url_rules.judge_urls(pages).collect()}
    assert [judged[i]["verdict"] for i in range(len(urls))] == list(urls.values())
    assert (judged[0]["host"], judged[0]["path"], judged[0]["rule"]) == ("a.org", "/x", "org/") and judged[3]["rule"] is None


def test_glob_automaton_agrees_with_regular_expressions():
    rng = random.Random(2)
    patterns = ["".join(rng.choices(["a", "b", "/", "?", "*", "**"], k=rng.randint(1, 9))) for _ in range(80)]
    words = ["".join(rng.choices("ab/c", k=rng.randint(0, 8))) for _ in range(300)]
    found = url_rules.GlobAutomaton(patterns).matches(words)
    tokens = {"**": "(?s:.*)", "*": "[^/]*", "?": "(?s:.)"}
    for j, pattern in enumerate(patterns):
        expression = re.compile("".join(tokens.get(t, t) for t in url_rules._tokens(pattern)))
        assert found[:, j].tolist() == [bool(expression.fullmatch(w)) for w in words], pattern


def test_vector_links(spark):
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((60, 16))
    vectors = np.concatenate([centres, centres[:25] + 0.08 * rng.standard_normal((25, 16)), centres[:3]])
    made = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16)]
    usable = vector_links.unit_vectors(spark.createDataFrame(made, "vec_id long, embedding array<double>"))
    found = vector_links.link_vectors(usable).toPandas().set_index("id").sort_index()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= vector_links.COSINE).sum(axis=1) - 1
    assert found.index.tolist() == list(range(len(vectors)))
    assert (found["n_links"].to_numpy() <= links).all() and found["n_links"].sum() >= 0.9 * links.sum()
    assert (found["component"] <= found.index).all()


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (7, 7)], "a long, b long")
    found = {r["id"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 99: 99, 100: 99}


def test_toxicity_learns_disguised_insults():
    # Invented documents; the insults are mild stand-ins.
    rng = random.Random(8)
    insults = ["blockhead", "nitwit"]
    made = [(prose(rng, 30), 0) for _ in range(150)] + [(f"{prose(rng, 15)} {rng.choice(insults)} {prose(rng, 15)}", 1) for _ in range(60)]
    scorer = toxicity.Scorer(toxicity.train(pd.DataFrame(made, columns=["text", "toxic"])))
    for text in ("you nitwit", "you n.i.t.w.i.t now", "b l o c k h e a d", "what a bloxckhead"):
        assert scorer.score(text) >= toxicity.THRESHOLD, text
    clean = [scorer.score(prose(rng, 40)) for _ in range(50)]
    assert np.mean(np.array(clean) >= toxicity.THRESHOLD) <= 0.04 and scorer.score("") < toxicity.THRESHOLD


def test_spans_of_many_secrets(spark):
    # Made-up keys, every third one too short to count, with characters of several bytes between them.
    counts = [0, 1, 255, 256, 257, 900]
    made = ["é ".join(f"AKIA{'X' * (5 if i % 3 == 0 else 20)}{i}" for i in range(n)) for n in counts]
    rule = next(i for i, r in enumerate(secret_scan.RULES) if r.kind == "access")
    frame = spark.createDataFrame(list(enumerate(made)), "id long, text string")
    found = frame.select("id", secret_scan.spans_of(secret_scan.RULES[rule], rule).alias("spans")).collect()
    for row in found:
        matches = [m for m in re.finditer("AKIA[A-Z0-9]+", made[row["id"]]) if len(m.group()) >= 20]
        assert [(s["start"], s["stop"]) for s in row["spans"] or []] == [m.span() for m in matches]


def test_small_tables_need_no_python(spark):
    rows = [(1, 'quoted "é"', None), (None, "", 2.5)]
    schema = "id long, name string, share double"
    made = small_table(spark, rows, schema)
    assert made.dtypes == spark.createDataFrame([], schema).dtypes and [tuple(r) for r in made.collect()] == rows
    assert small_table(spark, [], schema).count() == 0
    candidates = secret_scan.candidate_rules(spark.range(3).select("id", F.lit("").alias("text")), secret_scan.RULES[:1])
    # Rows that Python has to read for Spark are shown as an existing RDD.
    assert "ExistingRDD" not in candidates._jdf.queryExecution().toString()


def test_word_memory_is_bounded():
    words = [f"w{i}" for i in range(250_000)]
    hashes = weighted_minhash.WordHashes()
    scorer = toxicity.Scorer(toxicity.Machine(np.zeros(toxicity.CODES, dtype=np.float32), 1.0, 0.0, 0.0))
    expected = weighted_minhash.WordHashes().of(" ".join(words[:1000]))
    for begin in range(0, len(words), 1000):
        part = " ".join(words[begin:begin + 1000])
        assert len(hashes.of(part)) == 1000 and scorer.score(part) == 0.5
        assert max(len(hashes), len(scorer.margins)) <= 100_000
    assert (hashes.of(" ".join(words[:1000])) == expected).all()
