"""The text operators on small made-up rows, against plain re-statements of their results."""

import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer
from pyspark.sql import functions as F

import corpus_pipeline
from lakeloom.llm import (
    chats, decontamination, fingerprints, language, near_duplicates, secrets, token_files, toxicity, warc, word_bpe,
)
from lakeloom.llm.shared import staging_path, tokenizer_file
from tests.conftest import data_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ODD = [None, "", "  \n ", "one", "two words", "A b\tc  d\n", "x" * 3000, "日本語 テキスト", "it's 'S <|endoftext|> ½ İ Σας"]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)], DOCS)


def words(n, seed):
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(n)]


def test_word_bpe_agrees_with_the_tokenizers_library(spark):
    spec = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_str(spec)
    df = word_bpe.decode_words(word_bpe.encode_words(documents(spark, ODD), spec), spec)
    for row in df.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_token_files_keep_ids_and_starts(spark):
    spec = tokenizer_file("byte_bpe_50k.json")
    library, path = Tokenizer.from_str(spec), staging_path(spark, "t")
    token_files.write_token_files(documents(spark, ODD), path, spec)
    start = 0
    for row in sorted(token_files.with_checksums(token_files.read_token_files(spark, path)).collect()):
        ids = [*library.encode(ODD[row.doc_id] or "", add_special_tokens=False).ids, 0]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert token_files.read_token_files(spark, path).where("doc_id = 3").count() == 1


def test_near_duplicates_match_brute_force(spark):
    base = words(120, 1)
    texts = [*ODD, *ODD[3:5]]
    for i in range(25):  # copies with one to three changed words
        copy = list(base)
        for j in range(1 + i % 3):
            copy[(7 * i + 31 * j) % 120] = f"w{i}{j}"
        texts.append(" ".join(copy))
    sets, parent = [], list(range(len(texts)))
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(found[i:i + 3]) for i in range(max(1, len(found) - 2))} if found else set())
    for _ in texts:
        for a, left in enumerate(sets):
            for b, right in enumerate(sets):
                if left and right and 100 * len(left & right) >= 90 * len(left | right):
                    parent[a] = parent[b] = min(parent[a], parent[b])
    found = near_duplicates.near_duplicates(documents(spark, texts)).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {
        (i, len(s), parent[i]) for i, s in enumerate(sets)}
    kept = near_duplicates.keep_first(documents(spark, texts))
    assert {r.doc_id for r in kept.collect()} == {i for i, p in enumerate(parent) if i == p}


def test_near_copies_between_the_two_settings_leave_the_corpus(spark):
    base = words(200, 11)
    edited = [f"new{i}" if i in (30, 75, 120, 165) else w for i, w in enumerate(base)]
    docs = documents(spark, [" ".join(base), " ".join(edited), " ".join(words(200, 12))])
    linked = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs, shingle=3, percent=90).collect()}
    assert linked == {0: 0, 1: 1, 2: 2}
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == {0, 2}


def test_unrelated_texts_that_share_an_id_all_stay(spark):
    texts = [" ".join(words(50, seed)) for seed in (21, 22, 21)]
    docs = documents(spark, texts).withColumn("doc_id", F.when(F.col("doc_id") < 2, 7).otherwise(8).cast("long"))
    assert sorted(r.text for r in near_duplicates.keep_first(docs).collect()) == sorted(texts[:2])


@pytest.mark.parametrize("block", [3, 1000])
def test_groups_larger_than_a_block_lose_no_pair(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng = np.random.default_rng(5)
    base = rng.integers(0, 256, near_duplicates.PARTS)
    sets = []
    for node in range(40):
        parts = base.copy()
        parts[:rng.integers(0, 30)] += node + 1  # made-up summaries, some of them too different to be linked
        sets.append((node, int(rng.integers(95, 112)), node % 7, bytes((parts % 256).tolist())))
    groups = {1: sets[:25], 2: sets[20:], 3: sets[:2]}
    rows = [(token, len(group), *s) for token, group in groups.items() for s in group]
    expected = {
        (a[0], b[0]) for group in groups.values() for a in group for b in group
        if a[0] < b[0] and a[2] != b[2] and 100 * min(a[1], b[1]) >= 90 * max(a[1], b[1])
        and sum(x != y for x, y in zip(a[3], b[3], strict=True)) <= (a[1] + b[1]) / 19}
    members = spark.createDataFrame(rows, "token long, members long, node long, size long, component long, parts binary")
    found = [tuple(r) for r in near_duplicates.possible_in_groups(members).collect()]
    assert expected and len(found) == len(set(found)) and set(found) == expected


def test_benchmark_items_are_found_at_every_offset(spark):
    items = spark.createDataFrame([(1, " ".join(words(40, 2))), (2, " ".join(words(18, 3))), (3, None)], "item_id long, text string")
    texts = [None, "", *(" ".join(words(i, 9) + words(40, 2) + words(30, 8)) for i in range(9)),
             *(" ".join(words(i, 9) + words(18, 3) + words(9, 8)).upper() for i in range(9)), " ".join(words(300, 5))]
    found = decontamination.find_items(documents(spark, texts), items, "doc_id").collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, 1) for i in range(2, 11)} | {(i, 2) for i in range(11, 20)}
    assert {r.doc_id for r in decontamination.remove_contaminated(documents(spark, texts), items).collect()} == {0, 1, 20}


def leaks(spark, items, texts):
    items = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id long, text string")
    found = decontamination.find_items(documents(spark, [" ".join(t) for t in texts]), items, "doc_id")
    return {(r.doc_id, r.item_id) for r in found.collect()}


def test_short_benchmark_items_are_found_at_every_offset(spark):
    items = {n: words(n, 100 + n) for n in (1, 3, 5, 7, 8, 11, 14, 16)}
    placed = [(n, at) for n in items for at in range(8)]
    texts = [words(20 + at, 9) + items[n] + words(20, 8) for n, at in placed]
    texts += [words(20 + at, 9) + items[16][2:] + words(20, 8) for at in range(8)]
    assert leaks(spark, items, texts) == {(i, n) for i, n in enumerate([*(n for n, _ in placed), *[16] * 8])}


def test_trimmed_and_edited_benchmark_items_are_found_at_every_offset(spark):
    items = {n: words(n, 200 + n) for n in (17, 23, 29, 39, 46, 54, 59)}
    texts, expected = [], set()
    for n, item in items.items():
        lost = (n - 4) // 5  # shingles that may be missing
        edits = [n * (i + 1) // (lost // 5 + 1) for i in range(lost // 5)]
        edited = ["changed" if i in edits else w for i, w in enumerate(item)]
        for part in (item[lost:], item[:n - lost], item[lost // 2:n - lost + lost // 2], edited):
            for at in range(8):
                expected.add((len(texts), n))
                texts.append(words(20 + at, 9) + part + words(20, 8))
    assert leaks(spark, items, texts) == expected


def test_fingerprints_estimate_likeness(spark):
    text = words(400, 4)
    df = documents(spark, [" ".join(text), " ".join(text[:200]), None, "short text"])
    df = fingerprints.with_sketch(df, "text", "a")
    pairs = df.where("doc_id = 0").select("a").crossJoin(df.select("doc_id", df["a"].alias("b")))
    near = {r.doc_id: r for r in pairs.select("doc_id", fingerprints.resemblance("a", "b").alias("r"),
                                              fingerprints.containment("b", "a").alias("c"),
                                              fingerprints.distinct_shingles("b").alias("n")).collect()}
    assert near[0].r == 1 and near[1].r == pytest.approx(196 / 396, abs=0.15) and near[1].c > 0.75
    assert near[0].n == pytest.approx(396, rel=0.25) and (near[2].n, near[3].n) == (0, 1)
    parts = documents(spark, [" ".join(text[:204]), " ".join(text[200:])]).selectExpr("0 as k", "text")
    merged = fingerprints.merge_sketches(fingerprints.with_sketch(parts, "text", "a"), "k", "a").first().a
    assert merged == df.where("doc_id = 0").first().a


def test_archives_survive_record_marks_in_pages(spark):
    inner = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 2\r\n\r\nab\r\n\r\n"
    pages = [(1, "u", "y" * 120), (2, None, "y" * 120), (3, "u", None), (4, "u\r\nv", inner), (5, "u", inner * 3 + "é"), (6, "u", "ab")]
    path = staging_path(spark, "t")
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), path)
    found = {r.page_id: r for r in warc.read_archive(spark, path).collect()}
    assert {i: found[i].payload_bytes for i in found} == {i: len((h or "").encode()) for i, _, h in pages}
    assert (found[2].record_type, found[2].refers_to, found[1].refers_to) == ("revisit", 1, None)


def test_secrets_of_one_owner_are_masked_and_examples_stay(spark):
    own, example = "Zk3v9QmX7pLw2RtY8sBn", "aaaa1111bbbb2222cccc"  # both made up for this test
    texts = [f"password = {own}", f"see {own} there", None, ""] + [f"token: {example}"] * 12
    df = documents(spark, texts).withColumns({"source": F.col("doc_id").cast("string")})
    masked = {r.doc_id: r.text for r in secrets.redact_secrets(df).collect()}
    assert masked[0] == "[secret]" and masked[1] == "see [secret] there" and masked[2] is None
    assert masked[5] == f"token: {example}" and len(masked) == len(texts)


def test_snapshots_collapse_into_the_longest_conversation(spark):
    said = ["hi", "hello", "how?", "so"]  # chat turns made up for this test
    logs = [(c, t, "user", said[t]) for c, n in ((1, 2), (2, 4), (3, 4), (4, 1)) for t in range(n)]
    logs += [(5, 0, "user", "else"), (5, 0, "user", "else"), (None, 0, None, None)]
    found = {r.conv_id: r for r in chats.render_conversations(
        spark.createDataFrame(logs, "conv_id long, turn long, role string, text string")).collect()}
    assert set(found) == {2, 5, None} and (found[2].copies, found[2].n_turns, found[5].n_turns) == (2, 4, 1)
    assert found[5].text == "<|im_start|>user\nelse<|im_end|>\n"


def test_language_and_toxicity_on_held_out_documents(spark):
    folder = data_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = language.document_languages(spark, folder).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.97 * len(found)
    rows = toxicity.document_toxicity(spark, folder)
    found = rows.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    toxic, clean = ([r.score for r in found if r.toxic == k] for k in (1, 0))
    assert len(toxic) and np.mean([t > c for t in toxic for c in clean]) > 0.85
    assert rows.count() == docs.count()


def test_toxicity_knows_expressions_of_ordinary_words(spark):
    rng, rows = np.random.default_rng(3), []
    for i in range(200):  # made-up texts: both classes have the same words, in another order
        said = ["get", "lost", "now"] if i % 2 else ["now", "lost", "get"]
        rest = [f"word{k}" for k in rng.permutation(20)]
        rows.append((" ".join([*rest[:9], *said, *rest[9:]]), i % 2, i // 2 % 5))
    df = spark.createDataFrame(rows, "text string, toxic int, part int")
    found = toxicity.score_toxicity(df.where("part = 0").select("text", F.col("toxic").alias("truth")), df.where("part > 0")).collect()
    assert len(found) == 40 and np.mean([r.predicted == r.truth for r in found]) > 0.9


def test_operators_take_empty_tables(spark):
    none = documents(spark, []).cache()
    assert near_duplicates.near_duplicates(none).count() == 0
    assert language.predict_language(none, language.learn_languages(none)).count() == 0
    assert secrets.redact_secrets(none).count() == 0
    assert toxicity.score_toxicity(none.select("text"), none.selectExpr("text", "0 as toxic", "1 as part")).count() == 0


def test_pipeline_keeps_clean_documents(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = corpus_pipeline.run(spark, folder)
    assert 0.7 * docs.count() < found.count() <= docs.count()
