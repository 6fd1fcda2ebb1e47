"""Corpus operators against brute-force versions, round trips and held-out rows, odd rows included."""

import gzip
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from intervalflow.llm import archives, decontamination, embeddings, language, lines, mixing, sharding, simhash, text_classes, token_files, toxicity
from intervalflow.llm.components import connected_components

WORDS = [f"{a}{b}" for a in ("ba", "lo", "ti", "gre", "sun", "mor", "pa", "ke") for b in ("n", "rd", "st", "ma", "vel", "x", "qu", "del")]
SCHEMA = "doc_id long, text string, lang string, id string, `group` long, shard int, `a.b` int"


def sentence(rng, count):
    return " ".join(rng.choice(WORDS) for _ in range(count))


def rows_of(texts, lang="en"):
    """Documents with columns whose names clash with those the operators use."""
    return [(i, text, lang, "x", 7, 3, 1) for i, text in texts]


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Made-up texts: near copies, repeated rows, nulls, blanks, odd characters and a long text."""
    rng = random.Random(5)
    texts = [(i, sentence(rng, rng.randint(1, 80))) for i in range(120)]
    for i in range(120, 180):
        words = texts[i - 120][1].split()
        words[rng.randrange(len(words))] = "Changed"
        texts.append((i, " ".join(words)))
    texts += [(200, None), (201, ""), (202, " \t\n"), (203, "A b c D\x0be"), (204, sentence(rng, 30_000)), (3, texts[3][1]), (3, texts[3][1]), (None, "no id here"), (205, "É é ß \U0001f600 'sun'")]
    return texts, spark.createDataFrame(rows_of(texts), SCHEMA)


def components_of(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def plain_fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in lowered.replace("\t", " ").replace("\n", " ").replace("\x0b", " ").replace("\x0c", " ").replace("\r", " ").split(" ") if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_fingerprints_and_components_match_brute_force(odd_documents):
    texts, documents = odd_documents
    found = [r for r in simhash.simhash_components(documents).collect()]
    assert len(found) == len(texts)
    prints = {i: plain_fingerprint(t) for i, t in texts if i is not None}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    wanted = components_of(prints, links)
    assert len(links) > 5
    for row in found:
        if row["id"] is None:
            assert row["component_id"] is None
        else:
            assert (row["fingerprint"], row["component_id"]) == (f"{prints[row['id']]:016x}", wanted[row["id"]])


def test_large_groups_are_linked_like_small_ones(monkeypatch, spark):
    rng = np.random.default_rng(3)
    base = rng.integers(-(2**62), 2**62, 6)
    values = base[rng.integers(0, 6, 700)]
    for _ in range(4):
        values = values ^ np.where(rng.random(700) < 0.6, np.int64(1) << rng.integers(0, 63, 700), 0)
    values = np.unique(values)
    near = np.argwhere(np.bitwise_count((values[:, None] ^ values[None]).view(np.uint64)) <= 4)
    wanted = components_of(range(len(values)), near.tolist())
    monkeypatch.setattr(simhash, "GROUP_ROWS", 60)
    nodes = spark.createDataFrame([(i, int(v)) for i, v in enumerate(values)], "node long, fingerprint long")
    found = {r["node"]: r["component"] for r in connected_components(simhash.fingerprint_links(nodes, 4)).collect()}
    assert {n: found.get(n, n) for n in wanted} == wanted


def test_components_of_long_chains(spark):
    order = list(range(60))
    random.Random(1).shuffle(order)
    links = spark.createDataFrame([*zip(order, order[1:]), (5, 5), (None, 3), (100, 101)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {n: 0 for n in range(1, 60)} | {101: 100}


def test_shards_are_even_and_keep_equal_texts_together(spark):
    texts = [(i, "hot" if i < 400 else f"text {i % 450}") for i in range(1203)] + [(None, None), (7, "hot")]
    found = sharding.balanced_shards(spark.createDataFrame(rows_of(texts), SCHEMA), 8).collect()
    shards = {s: sorted(r["slot"] for r in found if r["shard"] == s) for s in range(8)}
    assert sum(map(len, shards.values())) == 1205
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    assert all(slots == list(range(len(slots))) for slots in shards.values())
    groups = {}
    for row in found:
        groups.setdefault(row["text_crc32"], set()).add(row["shard"])
    assert sum(len(s) > 1 for s in groups.values()) <= 7
    assert all(r["size"] == len((dict(texts)[r["id"]] or "").encode()) + 1 for r in found)


@pytest.mark.parametrize("sizes", [[400, 300, 300, 200, 100], [1400, 500, 90], [780] * 4])
def test_large_groups_lie_in_the_fewest_shards(spark, sizes):
    texts = [f"group {n}" for n, size in enumerate(sizes) for _ in range(size)]
    texts += [f"single {i}" for i in range(8 * 500 - len(texts))]
    random.Random(3).shuffle(texts)
    groups = {}
    for row in sharding.balanced_shards(spark.createDataFrame(rows_of(enumerate(texts)), SCHEMA), 8).collect():
        groups.setdefault(row["text_crc32"], set()).add(row["shard"])
    for n, size in enumerate(sizes):
        assert len(groups[zlib.crc32(f"group {n}".encode())]) == -(-size // 500)


def test_benchmark_items_are_found_with_other_numbers_and_names(spark):
    rng = random.Random(2)
    item = "A farmer named Mary sells 12 red apples and then 7 green pears to her old neighbour who pays 30 dollars"
    other = item.replace("Mary", "Peter").replace("12", "95").replace("30", "41")
    cut = "A farmer named Mary sells 12 red apples but keeps every green pear for a cake that nobody ever gets to see"
    texts = [(1, sentence(rng, 40) + " " + item + " " + sentence(rng, 9)), (2, f"{sentence(rng, 12)}.\n{other}."), (3, cut), (4, None), (5, ""), (None, item), (6, sentence(rng, 300))]
    benchmark = spark.createDataFrame([(10, item), (11, None), (12, "too short"), (13, sentence(rng, 30)), (10, item)], "item_id long, text string")
    found = decontamination.contaminated(spark.createDataFrame(rows_of(texts), SCHEMA), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(1, 10), (2, 10)]


def test_benchmark_items_are_found_in_any_letter_case(spark):
    rng = random.Random(8)
    item = "A farmer named Mary sells 12 red apples and then 7 green pears to her old neighbour"
    copies = [item, item.lower(), item.upper(), item.title(), "so: WHAT is 12 + 15?", "what is 12 + 16?", "too short"]
    texts = [(i, f"{sentence(rng, 30)} {copy} {sentence(rng, 10_000 if i == 1 else 20)}") for i, copy in enumerate(copies)]
    benchmark = spark.createDataFrame([(1, item), (2, "What is 12 + 15?"), (3, "too short"), (4, "")], "item_id long, text string")
    found = decontamination.contaminated(spark.createDataFrame(rows_of(texts), SCHEMA), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(0, 1), (1, 1), (2, 1), (3, 1), (4, 2)]


def test_slots_that_change_values_are_not_the_same_question(spark):
    item = "then Anna met Anna and Anna saw Anna while Anna heard Anna so Anna told Anna that Anna knew Anna"
    names = iter(["Ben", "Carl", "Dora", "Emil", "Fred", "Gina", "Hans", "Ida", "Jan", "Kurt"])
    changed = " ".join(next(names) if w == "Anna" else w for w in item.split())
    texts = [(1, changed), (2, item.replace("Anna", "Zoe"))]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = decontamination.contaminated(spark.createDataFrame(rows_of(texts), SCHEMA), benchmark).collect()
    assert [r["doc_id"] for r in found] == [2]


def test_versions_of_a_question_in_one_document_are_checked_apart(spark):
    item = "A farmer named Mary sells 12 red apples and then 7 green pears to her old neighbour who pays 30 dollars"
    names = [("Mary", "12", "7", "30"), ("Peter", "95", "8", "41"), ("Ada", "13", "9", "52"), ("Tom", "44", "5", "63")]
    versions = [item.replace("Mary", a).replace("12", b).replace(" 7 ", f" {c} ").replace("30", d) for a, b, c, d in names]
    texts = [(n, ". ".join(versions[:n])) for n in range(1, 5)]
    benchmark = spark.createDataFrame([(10, item)], "item_id long, text string")
    found = decontamination.contaminated(spark.createDataFrame(rows_of(texts), SCHEMA), benchmark).collect()
    assert {r["doc_id"]: r["consistency"] for r in found} == {n: 1.0 for n in range(1, 5)}


def test_later_passages_are_removed(spark):
    rng = random.Random(9)
    texts = [(i, "\n".join(rng.choice("abcd") for _ in range(rng.randint(0, 9)))) for i in range(60)] + [(70, None), (None, "a\nb\nc")]
    first, wanted = {}, {}
    for i, text in texts[:-1]:
        all_lines = (text or "").split("\n")
        covered = set()
        for at in range(len(all_lines) - 2):
            window = tuple(all_lines[at : at + 3])
            if first.setdefault(window, (i, at)) != (i, at):
                covered |= {at, at + 1, at + 2}
        wanted[i] = None if text is None else "\n".join(x for n, x in enumerate(all_lines) if n not in covered)
    found = {r["doc_id"]: r["text"] for r in lines.without_repeated_passages(spark.createDataFrame(rows_of(texts), SCHEMA)).collect()}
    assert found == wanted | {None: "a\nb\nc"}


def test_passages_inside_long_lines_are_removed(spark):
    rng = random.Random(12)
    passage = sentence(rng, 60)
    heads, tails = [f"{sentence(rng, 20)} head{i}" for i in range(4)], [f"tail{i} {sentence(rng, 30)}" for i in range(4)]
    broken = passage.replace(" ", "\n", 30).replace("\n", " ", 29)
    texts = [(i, f"{heads[i]} {broken if i == 3 else passage}  {tails[i]}") for i in range(4)] + [(4, sentence(rng, 300)), (5, passage[:200])]
    found = {r["doc_id"]: r["text"] for r in lines.without_repeated_passages(spark.createDataFrame(rows_of(texts), SCHEMA)).collect()}
    assert [found[i] for i in (0, 4, 5)] == [dict(texts)[i] for i in (0, 4, 5)]
    for i in (1, 2, 3):
        assert found[i].startswith(heads[i]) and found[i].endswith(tails[i])
        assert len(found[i].split()) - len(f"{heads[i]} {tails[i]}".split()) <= 2 * (lines.UNIT_WORDS - 1)
    assert "\n" in found[3]


def test_repeated_passages_are_removed_in_any_script(spark):
    """Made-up texts in capitals, Cyrillic letters and codes of one length, each with a passage of 50 words from an earlier one."""
    rng = random.Random(21)
    kinds = [lambda: sentence(rng, 1).upper() + "!!", lambda: "".join(rng.choice("авеиклмнорстуя") for _ in range(rng.randint(1, 9))), lambda: f"{rng.getrandbits(32):08x}"]
    texts, passages = [], []
    for kind in kinds * 8:
        passage = [kind() for _ in range(50)]
        passages.append(passage)
        for _ in range(2):
            texts.append((len(texts), " ".join([kind() for _ in range(rng.randrange(5, 60))] + passage + [kind() for _ in range(rng.randrange(5, 60))])))
    found = {r["doc_id"]: r["text"].split() for r in lines.without_repeated_passages(spark.createDataFrame(rows_of(texts), SCHEMA)).collect()}
    windows = lambda words: {tuple(words[i : i + 50]) for i in range(len(words) - 49)}
    left = sum(tuple(passage) in windows(found[2 * n + 1]) for n, passage in enumerate(passages))
    assert left == 0 and all(found[i] == text.split() for i, text in texts if i % 2 == 0)
    assert {word for _, text in texts for word in text.split()} == {word for words in found.values() for word in words}


def test_texts_that_only_share_phrases_are_not_cut_up_again(spark, monkeypatch):
    """Made-up texts that share a phrase of four words, and two that share a passage of 60."""
    rng = random.Random(17)
    fresh = lambda count: " ".join(f"{rng.getrandbits(40):x}" for _ in range(count))
    phrase, passage = "basin bright bell border", fresh(60)
    texts = [(i, f"{fresh(30)} {passage if i in (3, 7) else phrase} {fresh(30)}") for i in range(12)]
    opened, cut = lines.opened, []
    monkeypatch.setattr(lines, "opened", lambda texts, covered, *more: cut.append(covered) or opened(texts, covered, *more))
    found = {r["doc_id"]: r["text"] for r in lines.without_repeated_passages(spark.createDataFrame(rows_of(texts), SCHEMA)).collect()}
    assert [i for i, text in texts if found[i] != text] == [7]
    assert [r["covered_id"] for r in cut[-1].collect()] == [7]


def test_toxicity_is_learned_from_pairs_of_terms(spark):
    rng = random.Random(4)
    texts, labels = [], []
    for i in range(1500):  # made up: "vermin" is harmless unless the made-up group "zorgs" is named
        words = [rng.choice(WORDS) for _ in range(20)] + [w for w in ("vermin", "zorgs") if rng.random() < 0.5]
        texts.append((i, " ".join(words)))
        labels.append((i, int("vermin" in words and "zorgs" in words)))
    texts += [(2000, None), (2001, ""), (None, "vermin zorgs")]
    documents = spark.createDataFrame(rows_of(texts), SCHEMA)
    marks = spark.createDataFrame([x for x in labels if x[0] % 5] + [(None, 1), (9999, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.train(documents, marks)
    scores = {r["doc_id"]: r["s"] for r in documents.select("doc_id", toxicity.toxicity(model, F.col("text")).alias("s")).collect()}
    held = [(scores[i] >= 0.5) == bool(mark) for i, mark in labels if i % 5 == 0]
    assert np.mean(held) > 0.97
    assert scores[2000] == scores[2001] < 0.5 and all(0 <= s <= 1 for s in scores.values())


def test_toxicity_without_labels(spark):
    documents = spark.createDataFrame(rows_of([(1, "a b")]), SCHEMA)
    model = toxicity.train(documents, spark.createDataFrame([], "doc_id long, toxic int"))
    assert documents.select(toxicity.toxicity(model, F.col("text")).alias("s")).first()["s"] < 0.01


def two_languages(rng, count):
    """Made-up languages with different letters."""
    return [(i, " ".join("".join(rng.choice("abcde" if i % 2 else "vwxyz") for _ in range(5)) for _ in range(30))) for i in range(count)]


def test_rates_reach_the_wanted_shares(spark):
    texts = two_languages(random.Random(1), 300)
    rows = [(i, t, "aa" if i % 2 else None if i == 4 else "zz", "x", 7, 3, 1) for i, t in texts if i % 2 or i % 6 == 4] + rows_of([(900, None), (901, " ")], None)
    members, mix = mixing.mix_to_targets(spark.createDataFrame(rows, SCHEMA), {"aa": 0.4, "zz": 0.6}, class_column="lang")
    taken = mixing.domain_tokens(members, mix.rate(F.col("p")), 2)
    assert taken == pytest.approx(np.array([0.4, 0.6]) * taken.sum(), rel=0.02)
    assert min(r["r"] for r in members.select(mix.rate(F.col("p")).alias("r")).collect()) >= 0
    empty = spark.createDataFrame([], SCHEMA)
    assert mixing.mix_to_targets(empty, {"aa": 1.0}, class_column="lang")[0].count() == 0


def test_rare_domains_reach_their_shares(spark):
    rows = [(i, t, "aa" if i % 2 else "zz", "x", 7, 3, 1) for i, t in two_languages(random.Random(7), 600) if i % 2 or i % 60 == 0]
    members, mix = mixing.mix_to_targets(spark.createDataFrame(rows, SCHEMA), {"aa": 0.5, "zz": 0.5}, class_column="lang")
    taken = mixing.domain_tokens(members, mix.rate(F.col("p")), 2)
    assert taken == pytest.approx(np.array([0.5, 0.5]) * taken.sum(), rel=0.01) and not mix.missing


def test_targets_out_of_reach_are_reported(spark):
    members = spark.createDataFrame([(10, [1.0, 0.0]), (10, [0.5, 0.5])], "tokens long, p array<double>")
    mix = mixing.Mix(text_classes.Classes(["aa", "zz"], np.ones(2), np.zeros((4, 2))))
    with pytest.warns(UserWarning, match="missing by domain"):
        mixing.fit_mix(members, mix, np.array([0.0, 20.0]))
    assert sum(map(abs, mix.missing.values())) > 1


def test_page_language_uses_text_declaration_and_host(spark):
    classes = text_classes.train_classes(spark.createDataFrame([(i, t, "aa" if i % 2 else "zz") for i, t in two_languages(random.Random(3), 200)], "doc_id long, text string, lang string"), class_column="lang")
    pages = [(i, f"http://{'one' if i % 2 else 'two'}.example.org/{i}", f"<html lang='{'aa' if i % 2 else 'zz'}'><p>{t}</p></html>") for i, t in two_languages(random.Random(8), 60)]
    pages += [(100, "http://one.example.org/x", "<p></p>"), (101, None, None), (102, "not an address", "<html lang=aa><script>vwxyz</script></html>")]
    found = {r["page_id"]: r for r in language.identify_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), classes).collect()}
    assert all(found[i]["language"] == ("aa" if i % 2 else "zz") for i in range(60))
    assert found[100]["language"] == "aa" and found[100]["text_language"] is None and found[102]["language"] == "aa"
    assert found[101]["language"] in ("aa", "zz")


def arc_file(records, second_version=False):
    """A made-up archive in either version of the format."""
    fields = "URL IP-address Archive-date Content-type" + (" Result-code Checksum Location Offset Filename" if second_version else "") + " Archive-length"
    described = f"{1 + second_version} 0 crawler\n{fields}\n".encode()
    extra = " 200 - - 0 x.arc" if second_version else ""
    out = f"filedesc://x.arc 0.0.0.0 20010203040506 text/plain{extra} {len(described)}\n".encode() + described + b"\n"
    for url, date, block in records:
        out += f"{url} 1.2.3.4 {date} text/html{extra} {len(block)}\n".encode() + block + b"\n"
    return out


def test_archives_survive_conversion(spark):
    page = lambda key, body: b"HTTP/1.0 200 OK\r\nKey: %d\r\n\r\n%b" % (key, body)
    big = b"payload \xff\x00 \r\n\r\nWARC/1.0\r\n trap " * 60
    first = arc_file([("http://a b/1", "20020101000000", page(1, big)), ("http://a/2", "20020101000001", page(2, b"")), ("dns:a", "20020101000000", b"a 1.2.3.4")])
    second = arc_file([("http://a/3", "x", page(3, big)), ("http://a/4", "20020101000000", page(4, b"small")), ("http://a/5", "20020101000000", page(5, b"small"))], True)
    table = spark.createDataFrame([("1.arc", first), ("2.arc.gz", gzip.compress(second)), ("empty", b""), ("none", None), ("bad", b"no header here\n")], "path string, content binary")
    found = {r["key"]: r for r in archives.converted_captures(table, key_header="Key").where("key IS NOT NULL").collect()}
    assert {k: (r["record_type"], r["refers_to"], r["payload_bytes"]) for k, r in found.items()} == {
        1: ("revisit", 3, len(big)), 2: ("response", None, 0), 3: ("response", None, len(big)), 4: ("response", None, 5), 5: ("response", None, 5)}
    assert found[1]["payload_digest"] == found[3]["payload_digest"] == hashlib.sha1(big).hexdigest()


def test_vector_links_match_brute_force(monkeypatch, spark):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 32)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(40, 8))
    vectors = [(centres[i % 40] + rng.normal(size=8) * (0.15 if i % 3 else 0.6)).tolist() for i in range(700)]
    vectors += [vectors[5], vectors[5], None, [], [0.0] * 8, [float("nan")] + [1.0] * 7, [float("inf")] * 8, [None] + [1.0] * 7, [1.0, 2.0], [1.0, 2.0], [2.0, 4.1], [-2.0, 1.0], [1.0]]
    table = spark.createDataFrame([(i, v, i, 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, node long, block int")
    rows = np.array(vectors[:702])
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    near = np.argwhere(np.triu(rows @ rows.T >= 0.9, 1)).tolist() + [[708, 709], [708, 710], [709, 710]]
    wanted = components_of(range(len(vectors)), near)
    links = np.bincount(np.array(near).ravel(), minlength=len(vectors))
    found = embeddings.near_duplicate_vectors(table).collect()
    assert {r["id"]: (r["n_links"], r["component_id"], r["kept"]) for r in found} == {i: (links[i], c, i == c) for i, c in wanted.items()}


def test_token_files_round_trip(odd_documents, spark, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts, documents = odd_documents
    texts = sorted(((i, t) for i, t in texts if i is not None), key=lambda x: x[0])
    encoder, start, wanted = Tokenizer.from_file(path), 0, []
    for i, text in texts:
        ids = encoder.encode(text or "", add_special_tokens=False).ids + [2]
        wanted.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    found = token_files.tokenized_documents(documents, str(tmp_path / "two"), tokenizer_path=path, end_id=2)
    assert sorted((r["id"], r["start"], r["n_tokens"], r["ids_crc32"]) for r in found.collect()) == wanted
    foreign = spark.createDataFrame([(-5,), (10**12,), (7,), (None,), (7,)], "doc_id long")
    assert [r["id"] for r in token_files.find_documents(spark, str(tmp_path / "two"), foreign).collect()] == [7]
    wide = token_files.tokenized_documents(documents, str(tmp_path / "four"), tokenizer_path=path, end_id=49407)
    assert sorted((r["id"], r["n_tokens"]) for r in wide.collect()) == [(i, n) for i, _, n, _ in wanted]


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(1).choice(10**9, 5000, replace=False)
    sizes, flags = token_files.perfect_hash(keys)
    bits = np.packbits(np.pad(flags, (0, -len(flags) % 64)), bitorder="little").view("<u8")
    ranks = np.cumsum(np.r_[0, np.bitwise_count(bits)[:-1]])
    assert sorted(token_files.hashed_rows(keys, sizes, bits, ranks)) == list(range(5000))


@pytest.mark.parametrize("operator", [
    simhash.simhash_components, lambda d: sharding.balanced_shards(d, 4), lines.without_repeated_passages,
    lambda d: decontamination.contaminated(d, d.select(F.col("doc_id").alias("item_id"), "text")),
    lambda d: embeddings.near_duplicate_vectors(d.select("doc_id", F.split("text", "").cast("array<double>").alias("v")), id_column="doc_id", vector_column="v"),
])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


def test_words_are_encoded_as_in_whole_texts():
    """Made-up texts around the places where words and marks are cut."""
    import pyarrow as pa

    encoder = token_files.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2)
    texts = ["It's o'clock.,' A.b.C! ?", "<|endoftext|>. Word", "éa. ÉA! İx ΣΑΣ. ﬁ.", "a b. ́c é.", "1,000.5. x)..", "I'LL!! 'S", " a.\x1cb.", "", " . "]
    for part in (texts, texts[2:], ["<|ENDOFTEXT|> x"]):
        assert list(encoder.encode(pa.array(part))) == [np.array(encoder.whole(t), "<u2").tobytes() for t in part]


def test_vector_blocks_are_compared_without_shuffling_them_per_partner(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 16)
    # Made-up vectors: 40 directions with three slightly turned versions each.
    rng = np.random.default_rng(5)
    vectors = np.repeat(rng.normal(size=(40, 12)), 3, axis=0) + rng.normal(scale=0.05, size=(120, 12))
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = units @ units.T >= 0.9
    plans, vector_links = [], embeddings.vector_links

    def watched(*args):
        plans.append(vector_links(*args))
        return plans[-1]

    monkeypatch.setattr(embeddings, "vector_links", watched)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = embeddings.near_duplicate_vectors(frame).collect()
    assert {r["id"]: r["n_links"] for r in found} == dict(enumerate((near.sum(axis=1) - 1).tolist()))
    assert "Exchange" not in plans[0]._jdf.queryExecution().executedPlan().toString()


def test_rounds_bring_linked_documents_together(spark):
    # Made-up links: 900 pairs of documents, and 100 chains of three whose middle one is in two groups.
    pairs = [(2 * g + i, g) for g in range(900) for i in range(2)]
    chains = [(1800 + 3 * c + i, 900 + 2 * c + g) for c in range(100) for i, g in ((0, 0), (1, 0), (1, 1), (2, 1))]
    links = spark.createDataFrame(pairs + chains, "id long, `group` long")

    def cut(placed):
        spread = links.join(placed, "id").groupBy("group").agg(F.count_distinct("shard").alias("shards"))
        return spread.where("shards > 1").count()

    start, divided = sharding.first_places(links, 4000, 4)
    assert not divided and cut(start) > 500
    placed = sharding.propagate(links, 4000, 4, 8)
    assert placed.count() == 2100 and cut(placed) < 20
    assert placed.groupBy("shard").count().agg(F.max("count")).first()[0] <= 1000
